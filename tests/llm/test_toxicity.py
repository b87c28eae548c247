"""The insults are made up for the test."""

import random

from strata.llm.toxicity import ToxicityModel, fit_toxicity, fold, remove_toxic, score_toxicity


def labelled(spark, n=600):
    rng, docs, labels = random.Random(2), [], []
    for i in range(n):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(8, 200))]
        toxic = i % 6 == 0
        for _ in range(3 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "Grobn1k", "zlorpish", "zlоrping"])  # the last has a Cyrillic letter
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic) if i % 50 else None))
    return spark.createDataFrame(docs, "doc_id bigint, text string, score string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    model = fit_toxicity(docs, labels.filter("doc_id % 5 != 0"))
    rows = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    wrong = [i for i, r in rows.items() if i % 5 == 0 and r.predicted != (i % 6 == 0)]
    assert len(rows) == 600 and len(wrong) <= 2
    kept = remove_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.predicted}


def test_folding_and_exceptions():
    assert fold("1D10T ｉdiоt 2024 a$$") == "idiot idiot 2024 a$$"
    model = ToxicityModel({"fool": 5.0, "moro*": 5.0}, frozenset({"fool proof"}))
    automaton = model.automaton()
    hits = [model.signal(t, automaton) > 0 for t in ("fool", "a fool!", "foolish", "moronic", "tomoro", "fool proof", "")]
    assert hits == [True, True, False, True, False, False, False]


def test_odd_rows(documents):
    docs = documents(None, "", "x" * 100000)
    one_class = fit_toxicity(docs, docs.selectExpr("doc_id", "0 as toxic"))
    assert [r.predicted for r in score_toxicity(docs, one_class).collect()] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), one_class).count() == 0

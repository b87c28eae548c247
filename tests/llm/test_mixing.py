import re
from collections import Counter

import pytest

from strata.llm.mixing import mix_documents, plan_mix


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes):
    """Targets by repeated sharing: what full sources leave goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        room = left - sum(2 * sizes[s] for s in full)
        share = {s: room * weight[s] / sum(weight[t] for t in names if t not in full) for s in names if s not in full}
        over = {s for s, t in share.items() if t > 2 * sizes[s]}
        if not over:
            return share | {s: 2 * sizes[s] for s in full}
        full |= over


def check(docs):
    texts = {r.doc_id: (words(r.text), r.source) for r in docs.collect()}
    sizes = Counter()
    for n, source in texts.values():
        sizes[source] += n
    expected, taken = targets(sizes), Counter()
    rows = plan_mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        size, source = texts[row.doc_id]
        assert (row.size, row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(expected[source])
        assert 0 <= row.taken <= 2 * size
        assert len(row.shards) == -(-row.taken // size) if size else row.taken == 0
        taken[source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    return rows


def test_plan_meets_targets(documents, sample):
    docs = documents(*["a b c d", "e f", None, "", "g"] * 12, sources=["x", "x", "y", None, "z", "é"] * 10)
    assert sorted(check(docs)) == sorted(check(docs.repartition(7)))
    for docs in sample.values():
        check(docs)


def test_mix_repeats_whole_rows(documents, sample):
    docs = sample["sf0.001"]
    plan = {r.doc_id: r for r in plan_mix(docs).collect()}
    mixed = Counter(r.doc_id for r in mix_documents(docs).select("doc_id").collect())
    assert mix_documents(docs).columns == docs.columns
    cut = [i for i, r in plan.items() if r.size and mixed[i] * r.size != r.taken]
    assert len(cut) <= docs.select("source").distinct().count()


def test_no_words(documents):
    assert [r.taken for r in plan_mix(documents(None, "")).collect()] == [0, 0]
    assert plan_mix(documents("a").limit(0)).count() == 0
    assert mix_documents(documents("a").limit(0)).count() == 0


def test_mix_alternates_sources_that_are_stored_apart(documents):
    docs = documents(*["some words"] * 400, sources=["a"] * 200 + ["b"] * 200).repartitionByRange(2, "source")
    plan = {r.doc_id: len(r.shards) for r in plan_mix(docs).collect()}
    mixed = mix_documents(docs)
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(plan)
    parts = mixed.rdd.map(lambda r: r.source).glom().collect()
    assert all(len(set(part)) == 2 for part in parts if len(part) > 20) and any(len(part) > 20 for part in parts)

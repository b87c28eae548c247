import random
import re

import numpy as np
import pytest

from strata.llm import ngram_join, signature_tree
from strata.llm.ngram_join import keep_one_of_each, link_documents


def shingle_set(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(docs):
    rows = link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components({r.doc_id: r.text for r in docs.collect()})
    return rows


def near_copies(seed, groups, each, edits):
    """Texts in groups that differ from their group's text in a few words."""
    rng, texts = random.Random(seed), []
    for g in range(groups):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice((12, 80, 300)))]
        for _ in range(each):
            text = base.copy()
            for _ in range(rng.randrange(edits)):
                text[rng.randrange(len(text))] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" ".join(text))
    return texts


def test_odd_texts(documents):
    check(documents(None, "", " \n", "a b", "A  b", "a b c", "É é", "é é", "one two three four five", "ONE two three four five\t",
                    "x" * 70000, "y " * 5000, "y " * 4000))
    assert link_documents(documents("a").limit(0)).count() == 0


def test_chains_of_near_copies(documents):
    check(documents(*near_copies(1, 12, 25, 9)))


def test_large_groups_are_walked_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 7)
    check(documents(*near_copies(2, 3, 80, 14)))


def test_sample_documents(sample):
    for docs in sample.values():
        check(docs)


def test_one_document_of_each_group_stays(documents):
    docs = documents("a b c d e f", "q", "A b c d e f", None, "q")
    out = keep_one_of_each(docs)
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [0, 1, 3]


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", "x"), (None, "clean", "x"), (None, "clean", "y"), (1, "A b c d e f", "x"), (2, "q", "x"), (2, "q", "x"),
            (None, "twice", "x"), (None, "twice", "x"), (3, None, "x")]
    out = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == [(0, "clean"), (0, "twice"), (1, "A b c d e f"), (2, "q"), (3, "")]


@pytest.mark.parametrize("bits", [256, 4096])
def test_tree_keeps_every_linked_pair(bits):
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 10 ** 6, rng.integers(1, 60))
        sets += [np.unique(np.r_[base[rng.random(len(base)) < 0.95], rng.integers(0, 10 ** 6, 1)]) for _ in range(4)]
    held = np.zeros((len(sets), bits), bool)
    for row, values in zip(held, sets, strict=True):
        row[values % bits] = True
    size = np.array([len(s) for s in sets])
    packed = np.packbits(held, axis=1).view(np.uint64)
    group, alone = np.arange(len(sets)) // 60, np.arange(len(sets))
    found = {(int(a), int(b)) for x, y in signature_tree.candidate_pairs(
        signature_tree.Level(group, size, size, size - held.sum(axis=1), packed, alone, alone)) for a, b in zip(x, y, strict=True)}
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            common = len(np.intersect1d(sets[a], sets[b]))
            if group[a] == group[b] and 7 * common >= 3 * (size[a] + size[b]):
                assert (a, b) in found
    assert len(found) < len(sets) ** 2 / 8

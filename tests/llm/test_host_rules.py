import re
from collections import Counter

from strata.llm.host_rules import apply_quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = apply_quality_rules(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        expected = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.kept and row.base_failed)
    return rows


def test_measures_equal_direct_count(documents, sample):
    check(documents(None, "", "one", "a b c d e", "a b c d e f", "a a a a a a a", "x y z x y z x y z x y z q\nx\n \nx\n \n ",
                    "é#*$ \t\x0b%&|<>\r\n" * 3, " ".join(map(str, range(5000))) + " 1 2 3 4 5 6"))
    for docs in sample.values():
        assert any(r.kept for r in check(docs))


def test_bad_host_loses_its_clean_documents(documents):
    clean = " ".join(f"word{i}" for i in range(30))
    docs = documents(*["bad"] * 40, clean, *[clean] * 40, "short", sources=["spam"] * 41 + ["good"] * 41)
    kept = {r.doc_id for r in apply_quality_rules(docs).collect() if r.kept}
    assert kept == set(range(41, 81))
    assert apply_quality_rules(docs.limit(0)).count() == 0

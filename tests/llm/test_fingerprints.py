import hashlib
from collections import Counter

from strata.llm.fingerprints import fingerprint_documents


def weights(text):
    count = Counter()
    for word in text.split():
        count[word] += len(word)
    return count


def similarity(a, b):
    a, b = weights(a), weights(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def check(docs):
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    errors, prints = [], {}
    for i, (doc_id, text) in enumerate(texts):
        after, row, quarter = texts[(i + 1) % len(texts)][1], rows[doc_id], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        errors += [(similarity(text, edited) - row.near_edited, len(text)), (similarity(text, after) - row.near_next, len(text))]
    return errors


def root_mean_square(errors):
    return (sum(e * e for e, _ in errors) / len(errors)) ** 0.5


def test_likeness_estimates_weighted_jaccard(sample):
    for docs in sample.values():
        errors = check(docs)
        assert root_mean_square(errors) < 0.05 and abs(sum(e for e, _ in errors) / len(errors)) < 0.03


def test_texts_with_one_frequent_word(documents):
    """Made-up texts that share few words beside one word repeated up to 400 times."""
    words = [f"{'abcdefgh'[:1 + i % 8]}{i}" for i in range(60)]
    errors = check(documents(*[" ".join(words[i % 50:i % 50 + 3 + i % 8] + ["often"] * (1 + i * i * 7 % 400)) for i in range(120)]))
    assert root_mean_square(errors) < 0.06 and max(abs(e) for e, _ in errors) < 0.25


def test_small_and_empty_texts(documents):
    check(documents(None, "", "é", "one two", "one two", "🙂🙂🙂🙂 five six seven eight", " "))
    check(documents("alone in the table"))
    assert fingerprint_documents(documents("a").limit(0)).count() == 0

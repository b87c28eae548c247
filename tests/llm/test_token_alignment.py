import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import token_alignment
from strata.llm.token_alignment import align_tokens, byte_characters, linked_pairs


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_links(rows, files):
    """The same result, token by token."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte, cut = byte_characters(), []
    for doc_id, text in rows:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            cut.append((doc_id, 0, 0, [], []))
            continue
        ends = [{}, {}]
        for side, tokens in zip(ends, (a, b)):
            at = 0
            for n, (i, token) in enumerate(tokens):
                at += len(token)
                side[at] = (n, i)
        groups, links, last = [], [], (0, 0)
        for at in sorted(ends[0].keys() & ends[1].keys()):
            (n, i), (m, j) = ends[0][at], ends[1][at]
            groups.append("|".join(",".join(str(t) for t, _ in side[x:y + 1]) for side, x, y in ((a, last[0], n), (b, last[1], m))))
            links.append((i, j))
            last = (n + 1, m + 1)
        cut.append((doc_id, len(a), len(b), groups, links))
    counts, most = Counter(x for *_, links in cut for x in links), defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    result = [(doc_id, a, b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for doc_id, a, b, groups, links in cut]
    return sorted(result), counts, Counter(x for *_, links in cut for x in set(links))


def test_links_equal_plain_count(documents, sample, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "SEGMENT_DOCUMENTS", 40)
    monkeypatch.setattr(token_alignment, "_PAIRS", 3000)
    odd = documents(None, "", " ", "a", "a b  c", "x<|endoftext|></s>y", "▁ b", "\x00é́ 漢字 🙂", "\ttab\r\nline ", "ﬁ ½", "no " * 30_000, "a" * 50_000, "a")
    for docs in (odd, sample["odd"]):
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        expected, links, held = plain_links(rows, files)
        assert sorted(map(tuple, align_tokens(docs.repartition(3), *files).collect())) == expected
        found = linked_pairs(docs, *files).collect()
        assert {(r.a, r.b): (r.documents, r.links) for r in found} == {pair: (held[pair], n) for pair, n in links.items()}


def test_empty_table(documents, files):
    assert align_tokens(documents("a").limit(0), *files).count() == 0

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents
from strata.llm.tokenizer import id_type, read_tokenizer, token_ids


@pytest.mark.parametrize("window", [7, 4096])
def test_every_id_lies_in_one_piece(documents, sample, tokenizer_file, window):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for docs in (documents(None, "", "a", "word " * 40, "É ß<|endoftext|>x \x1c y"), sample["odd"]):
        docs = docs.repartition(3).cache()
        rows = pack_documents(docs, tokenizer_file, window, keep_ids=True).collect()
        plain = [tuple(r) for r in pack_documents(docs, tokenizer_file, window).collect()]
        assert sorted(tuple(r)[:-1] for r in rows) == sorted(plain)
        ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
        held = {i: [] for i in ids}
        for r in sorted(rows, key=lambda r: r.start):
            assert r.start == len(held[r.doc_id]) and r.length == len(r.ids) > 0 and r.doc_tokens == len(ids[r.doc_id])
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            held[r.doc_id] += r.ids
        assert held == ids
        end = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == end.get(r.sequence_id, 0)
            end[r.sequence_id] = r.offset + r.length
        assert sorted(end) == list(range(len(end)))
        assert all(end[s] == window for s in range(len(end) - 1)) and end[len(end) - 1] <= window


def test_empty_table(documents, tokenizer_file):
    assert pack_documents(documents("a").limit(0), tokenizer_file).count() == 0


def test_ids_of_random_words_equal_library(tokenizer_file):
    tokenizer, definition = Tokenizer.from_file(tokenizer_file), read_tokenizer(tokenizer_file)
    memo, rng = token_ids(definition, id_type(definition)), random.Random(6)
    parts = ["the", "ING", "éa", "Straße", "ÿ", "***", "$$", ".", "_", "'s", "<|", "|>", "<|endoftext|>", "İ", "ς", "12", "漢", " ", "\n", "\x1c"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert np.frombuffer(memo.encode(text), memo.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids

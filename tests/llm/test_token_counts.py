import random

from tokenizers import Tokenizer

from strata.llm import token_counts
from strata.llm.token_counts import TokenCounter, count_tokens
from strata.llm.tokenizer import read_tokenizer


def test_counts_equal_library(documents, sample, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for docs in (documents(None, "", " ", "Héllo, wörld! it's 1234", "<|endoftext|>a<|startoftext|>", "ab " * 90000, "q" * 3000),
                 *sample.values()):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in count_tokens(docs, tokenizer_file, limit=50).collect():
            n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 50)


def test_random_texts_and_chunks(monkeypatch, tokenizer_file):
    tokenizer, counter = Tokenizer.from_file(tokenizer_file), TokenCounter(read_tokenizer(tokenizer_file))
    rng = random.Random(4)
    letters = "abctheing'sd 012 \n\t\x1c\x85\xa0éÉßΣςİıéĳ漢字🙂<|>.,!?$-_  ​́"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        for size in (1 << 16, 1, 5):
            monkeypatch.setattr(token_counts, "CHUNK_CHARS", size)
            assert counter.count(text) == n

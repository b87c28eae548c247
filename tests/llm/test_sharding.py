import zlib
from collections import Counter

from strata.llm.sharding import shard_documents


def check(docs, shards):
    texts = {r.doc_id: (r.text or "", r.source) for r in docs.collect()}
    rows = shard_documents(docs, shards).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes[s] for s in range(shards)) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for row in rows:
        data = texts[row.doc_id][0].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    mixture = Counter((texts[r.doc_id][1], r.shard) for r in rows)
    for source, n in Counter(source for _, source in texts.values()).items():
        for shard in range(shards):
            assert abs(mixture[source, shard] - n / shards) <= 2
    return rows


def test_shards_match_mixture(documents, sample):
    docs = documents(*["same", None, "é"] * 30, sources=(["a"] * 5 + [None, "b", "c", "b"]) * 10)
    assert sorted(check(docs, 8)) == sorted(check(docs.repartition(5), 8))
    check(documents("one", "two"), 8)
    for docs in sample.values():
        check(docs, 8)


def test_empty_table(documents):
    assert shard_documents(documents("a").limit(0)).count() == 0

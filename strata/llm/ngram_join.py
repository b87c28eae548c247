"""Near copies: documents whose sets of word n-grams have a Jaccard similarity of 3/4 or more.

1. Texts with equal sets become one member, so copies never meet each other.
2. Members that agree in a few minimum hashes, in one of many bands, form a
   group.  A linked pair misses all ``BANDS`` bands with a probability below one in a
   billion.
3. Each group's lowest and highest member are compared with all others, which joins most
   near copies in a number of comparisons that grows with the group, not its square.
4. Signature trees find the remaining pairs of every group that may be linked and
   are not joined yet.  Large groups are walked block by block.
5. All pairs found are decided on the whole sets, and linked members joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.components import connected_components
from strata.llm.scratch import ScratchTables, pin
from strata.llm.signature_tree import Level, candidate_pairs

SHINGLE_WORDS = 5
#: Bands and minimum hashes in each: 1 - 0.75**3 to the power of 40 is 3e-10.
BANDS, BAND_ROWS = 40, 3
BITMAP_BITS = 2048
#: Members of a group that one task compares.
GROUP_ROWS = 2000

_MEMO_WORDS = 1 << 17
_RANDOM = np.random.default_rng(5)
_PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_ORDERS = _RANDOM.integers(1, 1 << 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_BAND_MIX = _RANDOM.integers(1, 1 << 63, (1, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    """One memo for each Python worker, which runs many tasks in turn."""
    return WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams; a shorter text is one n-gram."""
    words = (text or "").encode().lower().split()  # on bytes, both steps only know ASCII
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    count = len(words) - width + 1
    total = np.full(count, _PLACES[SHINGLE_WORDS] * np.uint64(width), np.uint64)
    for k in range(width):
        total += mixed(hashes[k:k + count]) * _PLACES[k]
    return np.unique(mixed(total))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band from the least hashes under ``BANDS * BAND_ROWS`` orders."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_ORDERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        order = short[None, at:at + 1024] * _ORDERS
        order ^= order >> np.uint32(15)
        order *= np.uint32(0x2C1B3C6D)
        np.minimum(least, order.min(axis=1), out=least)
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
    return mixed((rows * _BAND_MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    held = np.zeros(BITMAP_BITS, bool)
    held[(hashes >> np.uint64(7)) % np.uint64(BITMAP_BITS)] = True
    return np.packbits(held)


def signatures(docs: DataFrame) -> DataFrame:
    """Size, identity, band keys and bitmap of every document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column(1):
                held = shingles(text.as_py())
                bits = bitmap(held)
                same = [int(mixed(held ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)]
                rows.append((len(held), *same, band_keys(held) if len(held) else None, bits.tobytes(),
                             len(held) - int(np.bitwise_count(bits).sum())))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "n_shingles", "same_1", "same_2", "bands", "bits", "excess"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, same_1 bigint, same_2 bigint, bands array<bigint>, "
                                "bits binary, excess bigint")


def whole_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n, held``: the sets themselves, 32 bits of each hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = [shingles(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, held), pa.int64()),
                 pa.array([np.unique(h.astype(np.uint32)).tobytes() for h in held], pa.binary())], names=["doc_id", "n", "held"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n bigint, held binary")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sets have 100 * intersection >= 75 * union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            common = np.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32),
                                                  assume_unique=True))
                               for x, y in zip(batch.column(4), batch.column(5), strict=True)], dtype=np.int64)
            yield batch.select([0, 1]).filter(pa.array(100 * common >= 75 * (n - common)))

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("held").alias(f"held_{side}")), side)
    close = pairs.filter("4 * n_a >= 3 * n_b and 4 * n_b >= 3 * n_a")
    return close.select("a", "b", "n_a", "n_b", "held_a", "held_b").mapInArrow(run, "a bigint, b bigint")


def cells(members: DataFrame) -> DataFrame:
    """Deal the members of every group to cells of bounded size in which all pairs meet
    that are not joined yet.

    Members outside the group's largest component meet all others; those inside
    need not meet each other."""
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("all"),
                                      F.count("*").alias("components")).filter("components > 1")
    small = F.col("all") <= GROUP_ROWS
    main_blocks = F.when(small, 0).otherwise(F.ceil(F.col("main.n") / GROUP_ROWS)).cast("int")
    rest_blocks = F.when(small, 1).otherwise(F.ceil((F.col("all") - F.col("main.n")) / GROUP_ROWS)).cast("int")
    rows = members.join(groups.select("key", F.col("main.component").alias("main"), main_blocks.alias("mains"),
                                      rest_blocks.alias("rests")), "key")
    inside = (F.col("mains") > 0) & (F.col("component") == F.col("main"))
    place = F.xxhash64("doc_id", "key")
    own = F.when(inside, F.pmod(place, F.greatest("mains", F.lit(1)))).otherwise(F.col("mains") + F.pmod(place, "rests")).cast("int")

    def across(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda y: F.struct(x.alias("x"), y.alias("y")))

    def down(y: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("mains") + F.col("rests") - 1), lambda x: F.struct(x.alias("x"), y.alias("y")))

    rows = rows.withColumn("own", own).withColumn("cell", F.explode(F.when(inside, across(F.col("own"))).otherwise(
        F.array_union(across(F.col("own")), down(F.col("own") - F.col("mains"))))))
    return rows.select("key", "cell.x", "cell.y", "component", "doc_id")


def tree_pairs(dealt: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of members in one cell that their signature tree can't rule out."""
    def walk(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key, x, y, joined, ids, size, excess = (table.column(i).to_numpy() for i in range(7))
        group = np.cumsum(np.r_[False, (np.diff(key) != 0) | (np.diff(x) != 0) | (np.diff(y) != 0)])
        bits = np.frombuffer(b"".join(table.column(7).to_pylist()), np.uint64).reshape(len(ids), -1)
        for a, b in candidate_pairs(Level(group, size, size, excess, bits, joined, joined)):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))],
                                             names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []  # the last cell so far, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*kept, batch])
            cell = np.column_stack([table.column(i).to_numpy() for i in range(3)])
            other = np.flatnonzero((cell != cell[-1]).any(axis=1))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut:
                yield from walk(table.slice(0, cut))
            kept = table.slice(cut).to_batches()
        if kept:
            yield from walk(pa.Table.from_batches(kept))

    rows = dealt.join(signed.select("doc_id", "n_shingles", "excess", "bits"), "doc_id")
    rows = rows.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y", "component", "n_shingles")
    return rows.select("key", "x", "y", "component", "doc_id", "n_shingles", "excess", "bits").mapInArrow(
        run, "a bigint, b bigint").filter("a < b").distinct()


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The component of near copies of every document.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's set
    and the smallest id reachable by links, itself included.  A text with fewer
    words than an n-gram is one n-gram; NULL texts and those without words have an
    empty set and no links.  Rows with equal ids are one document.  Other
    columns are ignored; an empty table gives no rows."""
    tables = ScratchTables(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    signed = tables.write("signatures", signatures(docs))
    copies = tables.write("copies", signed.filter("n_shingles > 0").groupBy("same_1", "same_2").agg(F.min("doc_id").alias("member")))
    keys = signed.join(copies.select(F.col("member").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    groups = tables.write("groups", keys.join(shared, "key"))
    sets = tables.write("sets", whole_sets(docs.join(groups.select("doc_id").distinct(), "doc_id")))

    ends = groups.select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    links = tables.write("links", linked(ends, sets))
    joined = connected_components(links, tables, "joined")
    members = groups.select("key", "doc_id").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = linked(tree_pairs(cells(members), signed), sets)
    final = connected_components(links.unionByName(more), tables, "final")

    named = copies.join(final.withColumnRenamed("node", "member"), "member", "left").select(
        "same_1", "same_2", F.coalesce("component", "member").alias("component_id"))
    out = pin(signed.select("doc_id", "n_shingles", "same_1", "same_2").join(named, ["same_1", "same_2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    tables.drop()
    return out


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of every component of near copies, that of the smallest id.

    Documents without words stay; all columns stay.  Rows without an id are
    documents of their own and yield to those with one.  Of rows equal in all
    columns one stays; different rows of one id stay or go together."""
    row = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("__key", F.coalesce(F.col(id_column).cast("bigint"), row))
    kept = link_documents(keyed, "__key", text_column).filter("doc_id = component_id").select(
        F.col("doc_id").alias("__key")).distinct()
    out = keyed.join(kept, "__key", "left_semi")
    repeated = pin(keyed.groupBy("__key").count().filter("count > 1").select("__key"))
    if not repeated.isEmpty():
        out = out.join(repeated, "__key", "left_anti").unionByName(out.join(repeated, "__key", "left_semi").dropDuplicates())
    return out.select(*docs.columns)

"""How two tokenizers cut the same texts, and how strongly their tokens belong together.

Tokens of both that end at the same byte are linked.  How often two tokens are linked in the
whole corpus tells how well they match.  Counting works on inverted bitmaps:

1. One pass encodes every document with both tokenizers.  Documents are numbered within
   segments of bounded size; each keeps its distinct pairs with their counts.
2. For every pair and segment, bitmaps say which documents hold the pair.  The first holds a bit for
   every such document; further planes hold the binary digits of how many more times it is linked.
   Bitmaps are compressed to their bytes that are not zero, and bits of one byte are merged by OR.
3. Set bits, weighted by plane, give each pair's documents and links in the corpus.
4. These scores go back along the bitmaps to the documents that hold the pair.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import ScratchTables, pin
from strata.llm.tokenizer import read_tokenizer

#: Documents that share the bitmaps of one segment.
SEGMENT_DOCUMENTS = 8192

#: How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents encoded, and pairs inverted, at once.
_SLICE, _PAIRS = 500, 1 << 21


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Visible characters stand for themselves, all other bytes for characters from U+0100 on, in order."""
    seen = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokens:
    """A byte-level vocabulary of the ``tokenizers`` library; special tokens in a text are plain text."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        if rules["pre_tokenizer"]["type"] != "ByteLevel" or rules["normalizer"]:
            raise ValueError("not a byte-level vocabulary")
        special, byte = {t["content"] for t in rules["added_tokens"]}, byte_characters()
        ranks = {bytes(byte[c] for c in entry): i for entry, i in rules["model"]["vocab"].items() if entry not in special}
        # The ids are in the order of merging, which is all that this encoder needs; it takes a third of the time.
        self.encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            self.bytes[i] = entry

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoder.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A ``sentencepiece`` model that puts a space before a text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Links between the tokens of two tokenizers in one text."""

    def __init__(self, definition: str, model: bytes):
        self.sides = ByteLevelTokens(definition), PieceTokens(model)
        self.widths = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        #: What a token writes into the text of groups, by twice its id, plus one where a group's side ends.
        self.written = [f"{i}{end}".encode() for side, last in zip(self.sides, "|;", strict=True)
                        for i in range(len(side.bytes)) for end in (",", last)]

    def align(self, text: str, ids: tuple[list[int], list[int]]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of both, groups, their checksum, and the distinct linked pairs with their counts."""
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.bytes.__getitem__, i)) != whole for side, i in zip(self.sides, ids, strict=True)):
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        a, b = (np.array(i, np.int64) for i in ids)
        ends_a, ends_b = (np.cumsum(width[i]) for width, i in zip(self.widths, (a, b), strict=True))
        at = np.zeros((2, len(whole) + 1), bool)
        at[0, ends_a], at[1, ends_b] = True, True
        last_a, last_b = at[1, ends_a], at[0, ends_b]
        # Each group lists its tokens of a, then those of b.
        stops_a, stops_b = (np.r_[0, np.flatnonzero(last) + 1] for last in (last_a, last_b))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + stops_b[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        order[np.arange(len(b)) + stops_a[np.cumsum(last_b) - last_b + 1]] = 2 * (b + len(self.widths[0])) + last_b
        groups = b"".join(map(self.written.__getitem__, order.tolist()))[:-1]
        pairs, times = np.unique((a[last_a] << 32) | b[last_b], return_counts=True)
        return len(a), len(b), len(stops_a) - 1, hashlib.sha256(groups).hexdigest(), pairs, times


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One for each Python worker, which runs many tasks in turn."""
    return Aligner(definition, model)


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Every document's place, token counts and linked pairs."""
    with open(piece_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_tokenizer(byte_level_file), file.read()))
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "segment", "place", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen, cutter = TaskContext.get().partitionId() << 32, 0, aligner(*shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(at, _SLICE)
                texts = [text or "" for text in batch.column(1).to_pylist()]
                found = map(cutter.align, texts, zip(*(side.encode(texts) for side in cutter.sides), strict=True))
                *counts, pairs, times = zip(*found, strict=True)
                number = np.arange(seen, seen + len(texts))
                seen += len(texts)
                starts = np.cumsum([0, *map(len, pairs)])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(first + number // SEGMENT_DOCUMENTS),
                     pa.array((number % SEGMENT_DOCUMENTS).astype(np.int32)),
                     *(pa.array(c, pa.int64()) for c in counts[:3]), pa.array(counts[3], pa.string()),
                     lists(np.concatenate(pairs), starts), lists(np.concatenate(times).astype(np.int32), starts)], names=names)

    return docs.mapInArrow(run, f"doc_id {id_kind}, segment bigint, place int, n_a bigint, n_b bigint, n_groups bigint, "
                                "groups_sha256 string, pairs array<bigint>, times array<int>")


def plane_bitmaps(pair: np.ndarray, segment: np.ndarray, place: np.ndarray, weight: int) -> pa.RecordBatch:
    """One compressed bitmap for each pair and segment, from rows sorted by pair, segment and place."""
    byte, bit = (place >> 3).astype(np.int16), (128 >> (place & 7)).astype(np.uint8)
    new_row = np.r_[True, (np.diff(pair) != 0) | (np.diff(segment) != 0)]
    new_byte = np.flatnonzero(new_row | np.r_[True, np.diff(byte) != 0])
    merged = np.bitwise_or.reduceat(bit, new_byte)
    starts, rows = np.flatnonzero(new_row[new_byte]), np.flatnonzero(new_row)
    held = np.add.reduceat(np.bitwise_count(merged).astype(np.int64), starts)
    return pa.RecordBatch.from_arrays(
        [pa.array(pair[rows]), pa.array(segment[rows]), pa.array(np.full(len(rows), weight)),
         pa.array(held if weight == 0 else np.zeros_like(held)), pa.array(held * max(weight, 1)),
         lists(byte[new_byte], starts), lists(merged.view(np.int8), starts)],
        names=["pair", "segment", "weight", "documents", "links", "bytes", "bits"])


def invert(aligned: DataFrame) -> DataFrame:
    """Bitmaps of the documents that hold each pair: ``pair, segment, weight, documents, links, bytes, bits``.

    ``weight`` is 0 for the bitmap of all documents that hold the pair, else the worth of a
    bit in further links.  A segment read by several tasks gets several bitmaps, of different documents."""
    def bitmaps(kept: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        pair, segment, place, times = map(np.concatenate, zip(*kept, strict=True))
        order = np.lexsort((place, segment, pair))
        pair, segment, place, more = pair[order], segment[order], place[order], times[order].astype(np.int64) - 1
        yield plane_bitmaps(pair, segment, place, 0)
        for plane in range(int(more.max()).bit_length()):
            held = (more >> plane & 1).astype(bool)
            if held.any():
                yield plane_bitmaps(pair[held], segment[held], place[held], 1 << plane)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                segment, place, pairs, times = batch.slice(at, _SLICE).columns
                lengths = pairs.value_lengths().to_numpy()
                if not lengths.sum():
                    continue
                kept.append((pairs.flatten().to_numpy(), np.repeat(segment.to_numpy(), lengths),
                             np.repeat(place.to_numpy(), lengths), times.flatten().to_numpy()))
                size += int(lengths.sum())
                if size >= _PAIRS:
                    yield from bitmaps(kept)
                    kept, size = [], 0
        if kept:
            yield from bitmaps(kept)

    return aligned.select("segment", "place", "pairs", "times").mapInArrow(
        run, "pair bigint, segment bigint, weight bigint, documents bigint, links bigint, bytes array<smallint>, bits array<tinyint>")


def pair_scores(bitmaps: DataFrame) -> DataFrame:
    """``pair, a, b, documents, links, best``: how often two tokens are linked in the corpus, and whether
    no other ``a`` is linked with ``b`` more often."""
    counts = bitmaps.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")).select(
        "pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("b"),
        "documents", "links")
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def return_scores(bitmaps: DataFrame, scores: DataFrame) -> DataFrame:
    """``segment, place, count_sum, n_best``: the scores of all links of each document that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            segment, weight, links, best, at, bits = batch.columns
            lengths = at.value_lengths().to_numpy()
            byte, bit = np.nonzero(np.unpackbits(bits.flatten().to_numpy().view(np.uint8)[:, None], axis=1))
            place = at.flatten().to_numpy()[byte].astype(np.int64) * 8 + bit
            row = np.repeat(np.arange(len(lengths)), lengths)[byte]
            worth = np.maximum(weight.to_numpy(), 1)[row]
            scored = np.column_stack([worth * links.to_numpy()[row], worth * best.to_numpy(zero_copy_only=False)[row]])
            owner = segment.to_numpy()[row]
            for one in np.unique(owner):
                mine = owner == one
                np.add.at(sums.setdefault(int(one), np.zeros((SEGMENT_DOCUMENTS, 2), np.int64)), place[mine], scored[mine])
        for one, held in sums.items():
            place = np.flatnonzero(held[:, 1] + held[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), one)), pa.array(place.astype(np.int32)), pa.array(held[place, 0]), pa.array(held[place, 1])],
                names=["segment", "place", "count_sum", "n_best"])

    scored = bitmaps.join(scores.select("pair", F.col("links").alias("count"), "best"), "pair")
    return scored.select("segment", "weight", "count", "best", "bytes", "bits").repartition("segment").mapInArrow(
        run, "segment bigint, place int, count_sum bigint, n_best bigint")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Compare how a byte-level vocabulary (a) and a piece model (b) cut every document.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (parts between bytes where tokens of both end), ``n_links``, ``n_best``
    (links to the ``a`` that the corpus links most often with their ``b``, ties included), ``count_sum`` (corpus-wide counts
    of all links) and ``groups_sha256`` (checksum of the groups' ids).  Texts that are NULL or empty, or that a
    tokenizer changes, have no tokens: all zeros and an empty checksum.  Repeated rows count as often as they
    occur.  Other columns are ignored; an empty table gives no rows."""
    tables = ScratchTables(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    aligned = tables.write("aligned", align(docs, byte_level_file, piece_file))
    bitmaps = tables.write("bitmaps", invert(aligned))
    returned = return_scores(bitmaps, pair_scores(bitmaps))
    out = pin(aligned.drop("pairs", "times").join(returned, ["segment", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    tables.drop()
    return out


def linked_pairs(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All pairs of linked tokens in the corpus, with their documents and links (see ``pair_scores``)."""
    tables = ScratchTables(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    scores = pin(pair_scores(tables.write("bitmaps", invert(align(docs, byte_level_file, piece_file)))))
    tables.drop()
    return scores

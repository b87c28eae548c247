"""Packing documents into training sequences of a fixed length.

Concatenate and cut.  All documents, each closed by an end token, form one
stream of token ids, and every ``window`` ids make a sequence:

1. One pass tokenizes the documents.  Each row keeps its ids and the number
   of ids before it in its partition; the result is written once.
2. Prefix sums over the partitions' totals (one row per partition) turn these
   positions into positions in the whole stream.
3. A second pass cuts each document where a window ends.  Its pieces are the
   boundary records: which ids of which document lie where in which sequence.

No row moves between partitions, no task sees more than its own documents,
and only the last sequence can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import slices
from strata.llm.scratch import ScratchTables, pin
from strata.llm.tokenizer import id_type, read_tokenizer, token_ids

WINDOW = 4096
END_ID = 2


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Ids of every document with its place in its partition:
    ``doc_id, part, before, doc_tokens, ids``."""
    definition = read_tokenizer(tokenizer_file)
    dtype = id_type(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        memo = token_ids(shared.value, dtype)
        end, width = np.array([end_id], dtype=dtype).tobytes(), np.dtype(dtype).itemsize
        for batch in slices(batches):
            ids = [memo.encode(text or "") + end for text in batch.column(1).to_pylist()]
            counts = np.array([len(x) // width for x in ids], dtype=np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(counts),
                 pa.array(ids, pa.binary())], names=["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select(id_column, text_column).mapInArrow(
        run, f"doc_id {id_kind}, part int, before bigint, doc_tokens bigint, ids binary")


def cut(tokenized: DataFrame, window: int, dtype: str, keep_ids: bool) -> DataFrame:
    """Pieces of documents whose place in the whole stream is ``position``."""
    id_kind = tokenized.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            position, total = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            first, last = position // window, (position + total - 1) // window
            pieces = last - first + 1
            row = np.repeat(np.arange(len(pieces)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * window, position[row])
            stop = np.minimum((sequence + 1) * window, (position + total)[row])
            start, ids = begin - position[row], batch.column(3)
            cuts = [np.frombuffer(ids[r].as_buffer(), dtype)[a:b].astype("<u4")
                    for r, a, b in zip(row.tolist(), start.tolist(), (stop - position[row]).tolist(), strict=True)]
            arrays = [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(stop - begin),
                      pa.array([zlib.crc32(x) for x in cuts], pa.int64()), pa.array(total[row]), pa.array(sequence),
                      pa.array(begin - sequence * window)]
            if keep_ids:
                arrays.append(pa.array([x.view("<i4") for x in cuts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=columns + ["ids"] * keep_ids)

    schema = (f"doc_id {id_kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint" + ", ids array<int>" * keep_ids)
    return tokenized.select("doc_id", "position", "doc_tokens", "ids").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
                   id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``window`` token ids.

    Returns one row per piece: the document, the piece's first id in it
    (``start``), its ``length``, the CRC-32 of its ids, the document's ids in
    all, and the piece's sequence and ``offset`` there; with ``keep_ids`` also
    the ids.  A NULL or empty text is its end token alone.  Repeated rows are
    packed as often as they occur, and columns other than the two named are
    ignored.  An empty table gives no pieces."""
    tables = ScratchTables(docs.sparkSession)
    tokenized = tables.write("tokens", tokenize(docs, tokenizer_file, end_id, id_column, text_column))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the first pass.
    offsets = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = tokenized.join(F.broadcast(offsets), "part").withColumn("position", F.col("offset") + F.col("before"))
    pieces = cut(placed, window, id_type(read_tokenizer(tokenizer_file)), keep_ids)
    if keep_ids:  # as large as the written ids, which it goes on reading
        tables.drop_at_exit()
        return pieces
    pieces = pin(pieces)
    tables.drop()
    return pieces

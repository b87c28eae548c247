"""Shards that each match the corpus mixture, by proportional stratified interleaving.

The rows of every source are put into a seeded random order.  A row's rank,
divided by its source's row count, says how far into the source it lies; sorting
all rows by this fraction interleaves the sources in proportion.  Any run of
the sorted rows then has the mixture of the whole, and cutting it into equal
runs gives the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.positions import hash_order, running_total, source_key
from strata.llm.scratch import pin


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 17, id_column: str = "doc_id",
                    text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Assign every row to one of ``shards`` shards whose row counts differ by one at most.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size``
    is the text's UTF-8 bytes plus 1, ``slot`` the row's place in its shard, and
    ``law`` is ``rows``, under which ``grown_shard`` is NULL.  NULL texts count as
    empty and NULL sources as one more source.  Repeated rows get slots of their
    own.  Other columns are ignored; an empty table gives no rows."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = pin(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), source_key(F.col(source_column)).alias("source"))
        .withColumn("shuffled", hash_order("doc_id", "text_crc32", seed=seed)))
    one, ties = F.lit(1), ["doc_id", "text_crc32", "size"]
    ranked = running_total(rows, ["source"], ["shuffled", *ties], one, "rank")
    counts = rows.groupBy("source").agg(F.count("*").alias("source_rows"))
    placed = pin(ranked.join(counts, "source")
                 .withColumn("fraction", (F.col("rank") + 0.5) / F.col("source_rows"))
                 .drop("rank", "source_rows"))
    total = max(1, rows.count())
    ordered = running_total(placed, [], ["fraction", "source", "shuffled", *ties], one, "position")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")  # position of the shard's first row
    return ordered.withColumn("shard", F.expr(f"cast(position * {shards}L div {total}L as int)")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("position") - first).cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

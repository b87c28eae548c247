"""Mixing sources to target weights.

Every source's documents lie in a seeded random order, and the mix takes words
from its start until the source's target is met; a target above the source's size
goes on with a second copy.  The words taken are dealt to output shards in
blocks of equal size by a splitting tree: a node holds the blocks of its
shards, draws at random which of them go to its left half, and passes the rest to the
right.  The draws per source thus follow the multivariate hypergeometric
distribution, no block is given twice and the number of blocks is exact at
every node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.positions import hash_order, running_total, source_key
from strata.llm.scratch import pin
from strata.operators.model import bounded_broadcast

WEIGHTS = (5, 2, 1)
#: Size of the mix against all sources together, and copies of a document at most.
MIX_SHARE, MAX_COPIES = 1.5, 2
#: Blocks that the whole mix is cut into; every source has at least one.
BLOCKS = 4096
SHARDS = 8
#: Parts of a shard that may go to partitions of their own.
SALTS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources take the weights in turn, by name.  A target stops at ``MAX_COPIES``
    times the source's size and the others share the excess by weight.  What a unit
    of weight then buys is the largest level at which the first sources, by size per
    weight, are full and the others divide the rest."""
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("all_words"))
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    full = F.coalesce(F.sum("source_size").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = (weighted.crossJoin(F.broadcast(total))  # one row
              .withColumn("level", (F.col("all_words") * share - full * MAX_COPIES) / open_weight))
    level = F.max("level").over(Window.partitionBy())
    target = F.least(level * F.col("weight"), F.col("source_size") * F.lit(float(MAX_COPIES)))
    return levels.select("source", "source_size", target.alias("target"))


def deal_blocks(targets: DataFrame, block_words: Column, shards: int, seed: int) -> DataFrame:
    """``source, block, shard`` for all blocks, dealt by the splitting tree."""
    blocks = F.ceil(F.col("target") / block_words).cast("int")
    node = (targets.filter(F.col("target") > 0)
            .select("source", F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1)).alias("block"))
            .agg(F.collect_list(F.struct("source", "block")).alias("held"))
            .select(F.lit(0).alias("first"), F.lit(shards).alias("n"), "held"))
    while shards > 1:
        drawn = F.array_sort(F.transform("held", lambda b: F.struct(
            F.xxhash64(F.lit(seed), F.col("first"), F.col("n"), b["source"], b["block"]).alias("draw"), b.alias("b"))))
        left_n = F.floor(F.col("n") / 2).cast("int")
        node = node.withColumn("drawn", drawn).withColumn(
            "left_blocks", F.round(F.size("drawn") * left_n / F.col("n")).cast("int"))
        left = F.struct(F.col("first"), left_n.alias("n"), F.slice("drawn", F.lit(1), F.col("left_blocks"))["b"].alias("held"))
        right = F.struct((F.col("first") + left_n).alias("first"), (F.col("n") - left_n).alias("n"),
                         F.slice("drawn", F.col("left_blocks") + 1, F.size("drawn"))["b"].alias("held"))
        node = node.select(F.explode(F.filter(F.array(left, right), lambda x: x["n"] > 0)).alias("x")).select("x.*")
        shards = (shards + 1) // 2
    return node.select("first", F.explode("held").alias("b")).select("b.source", "b.block", F.col("first").alias("shard"))


def deal_targets(targets: DataFrame, shards: int, seed: int) -> tuple[Column, DataFrame]:
    """Words of a block, and ``source, block, shard`` for all blocks."""
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    block_words = F.lit(max(1.0, words / BLOCKS))
    return block_words, pin(deal_blocks(targets, block_words, shards, seed))


def place_documents(docs: DataFrame, seed: int, id_column: str, text_column: str,
                    source_column: str) -> tuple[DataFrame, DataFrame]:
    """Each document's first word in its source's order (``start``), and the sources' targets."""
    rows = pin(docs.select(
        F.col(id_column).alias("doc_id"), source_key(F.col(source_column)).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        hash_order(F.col(id_column), seed=seed).alias("shuffled")))
    targets = pin(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    placed = running_total(rows, ["source"], ["shuffled", "doc_id", "size"], F.col("size"), "start")
    return placed.join(bounded_broadcast(targets), "source"), targets


def plan_mix(docs: DataFrame, shards: int = SHARDS, seed: int = 23, id_column: str = "doc_id",
             text_column: str = "text", source_column: str = "source") -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken, shards``: words of the
    document and of its source, the words wanted from the source, the words
    taken here (a document at a target's end gives its first words only), and the
    shard of each copy.  NULL texts have no words, a NULL source is the last
    source, and repeated rows count as documents of their own.  The same rows and
    ``seed`` give the same mix.  Other columns are ignored."""
    placed, targets = place_documents(docs, seed, id_column, text_column, source_column)
    block_words, dealt = deal_targets(targets, shards, seed)
    wanted, out = F.round("target").cast("bigint"), placed
    for copy in range(MAX_COPIES):
        begin = F.col("source_size") * copy + F.col("start")
        out = out.withColumns({
            f"taken_{copy}": F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin)),
            f"block_{copy}": F.floor(begin / block_words).cast("int")})
        out = out.join(dealt.select("source", F.col("block").alias(f"block_{copy}"), F.col("shard").alias(f"shard_{copy}")),
                       ["source", f"block_{copy}"], "left")
    copies = [F.when(F.col(f"taken_{c}") > 0, F.col(f"shard_{c}")) for c in range(MAX_COPIES)]
    return out.select("doc_id", "size", "source_size", "target",
                      sum((F.col(f"taken_{c}") for c in range(1, MAX_COPIES)), F.col("taken_0")).alias("taken"),
                      F.array_compact(F.array(*copies)).alias("shards"))


def mix_documents(docs: DataFrame, seed: int = 23, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it, whole.

    The document at a target's end is taken if most of it lies within.  The
    first document of each block says, by its place in the source's random order,
    which shard the documents from there on go to.  Each shard is spread over
    partitions and shuffled there, so sources alternate however ``docs`` is
    stored.  All columns stay."""
    placed, targets = place_documents(docs, seed, id_column, text_column, source_column)
    block_words, dealt = deal_targets(targets, SHARDS, seed)
    begins = [F.col("source_size") * c + F.col("start") for c in range(MAX_COPIES)]
    blocks = (placed.select("source", "target", "size", "shuffled", F.posexplode(F.array(*begins)).alias("copy", "begin"))
              .filter(F.col("begin") + F.col("size") / 2 < F.col("target"))
              .groupBy("source", "copy", F.floor(F.col("begin") / block_words).cast("int").alias("block"))
              .agg(F.min("shuffled").alias("first"), F.max("shuffled").alias("last")))
    cuts = blocks.join(dealt, ["source", "block"]).groupBy(F.col("source").alias("__source")).agg(*[
        column for c in range(MAX_COPIES) for column in (
            F.max(F.when(F.col("copy") == c, F.col("last"))).alias(f"__cut_{c}"),
            F.array_sort(F.collect_list(F.when(F.col("copy") == c, F.struct("first", "shard")))).alias(f"__blocks_{c}"))])
    place = hash_order(F.col(id_column), seed=seed)

    def shard(held: Column) -> Column:
        """Of the last block that begins at or before the row's place, by binary search."""
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(BLOCKS.bit_length()))])
        found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(held, at + step - 1)["first"] <= place, at + step).otherwise(at))
        return F.get(held, found - 1)["shard"]

    copies = F.array_compact(F.array(*[
        F.when(place <= F.col(f"__cut_{c}"), F.struct(F.lit(c).alias("copy"), shard(F.col(f"__blocks_{c}")).alias("shard")))
        for c in range(MAX_COPIES)]))
    taken = docs.join(bounded_broadcast(pin(cuts)), source_key(F.col(source_column)) == F.col("__source")).select(
        *docs.columns, F.explode(copies).alias("__taken"))
    salt = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column), "__taken.copy"), F.lit(SALTS))
    return taken.repartition(F.col("__taken.shard"), salt).sortWithinPartitions(
        "__taken.shard", F.xxhash64(F.lit(seed), F.col(id_column), "__taken.copy")).select(*docs.columns)

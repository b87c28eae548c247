"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, each weighing the characters it
fills.  Two gamma variates and a uniform one, drawn from the term's hash alone,
turn a term and its weight into a priority and a sample; the term of lowest
priority gives the sample of a slot.  Two texts then agree in a slot with the
probability of their generalised Jaccard similarity, the sum of the lower
weights over the sum of the higher ones.

A term is cut into pieces of bounded weight, which leaves that similarity as it is,
and each piece competes in the one slot that its hash names.  So all slots are
filled in one pass over the terms, a word that fills half of a text fills half of
the slots, and the agreement of two fingerprints estimates the similarity of
short texts as well as that of long ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 128
#: Largest weight that competes in one slot.
PIECE = 8
#: Priorities are compared to this part of a natural logarithm.
_STEPS = float(1 << 23)


def _uniform(term: Column, number: int) -> Column:
    """A number above 0 and up to 1 from the term's hash."""
    return (F.shiftrightunsigned(F.xxhash64(term, F.lit(number)), 11) + 1) / F.lit(float(1 << 53))


def in_pieces(term: Column, weight: Column) -> Column:
    """``piece`` and ``share`` of a term cut into pieces of at most ``PIECE``: the same pieces in every text, the last one excepted."""
    last = F.floor((weight - 1) / PIECE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.when(i == 0, term).otherwise(F.xxhash64(term, i)).alias("piece"), F.least(F.lit(PIECE), weight - i * PIECE).alias("share")))


def draw(term: Column, weight: Column) -> Column:
    """Priority (upper 32 bits, lowest wins) and sample (lower 32 bits) of a weighted term."""
    rate = -F.log(_uniform(term, 1) * _uniform(term, 2))  # gamma with shape 2
    reach = F.log(-F.log(_uniform(term, 3) * _uniform(term, 4)))
    shift = _uniform(term, 5)
    level = F.floor(F.log(weight) / rate + shift)
    priority = reach - rate * (level - shift) - rate
    place = F.least(F.greatest((priority + 128) * _STEPS, F.lit(0.0)), F.lit(float((1 << 31) - 1))).cast("bigint")
    return F.shiftleft(place, 32).bitwiseOR(F.xxhash64(term, level).bitwiseAND(F.lit((1 << 32) - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree, of those that either fills."""
    def slots(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, 16))

    filled = F.size(F.array_union(slots(a), slots(b)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)


def written(fingerprint: Column) -> Column:
    """Six hexadecimal digits per filled slot: the slot and 16 bits of its sample."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 6, "0")), "")


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Deal rows to ordered parts; each part also gets, as a guest, the row that follows its last.

    Only the parts' bounds and first ids, one row per part, are known to the driver."""
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    lows = F.array(*[F.lit(math.ceil(b)) for b in bounds]).cast("array<bigint>")
    part = F.size(F.filter(lows, lambda low: low <= F.col("doc_id")))
    firsts = docs.groupBy(part.alias("part")).agg(F.min("doc_id")).orderBy("part").collect()
    guests = [(firsts[i][1], firsts[i - 1][0]) for i in range(len(firsts))]  # the first row follows the last
    guests = docs.sparkSession.createDataFrame(guests, "doc_id bigint, host int")
    both = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest")),
                                   F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))))
    return docs.join(F.broadcast(guests), "doc_id", "left").withColumn("to", F.explode(both)).select(
        F.coalesce("to.part", F.lit(0)).alias("part"), F.coalesce("to.guest", F.lit(False)).alias("guest"), "doc_id", "text")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          slots: int = SLOTS) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy of it.

    The edited copy has its last quarter replaced by the beginning of the next
    document, in order of the ids.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``, the last two
    being the likeness to the edited copy and to the next document.  NULL and
    empty texts have an empty fingerprint, like only to itself.  Rows with equal ids
    follow each other by their text's hash.  Other columns are ignored."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    placed = in_order(rows, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = Window.partitionBy("part").orderBy("guest", "doc_id", F.xxhash64("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", 1, F.length("text") - quarter), F.substring(F.col("next"), F.lit(1), quarter))
    texts = placed.withColumns({"place": F.row_number().over(order), "next": F.coalesce(F.lead("text").over(order), F.lit(""))})
    texts = texts.select("part", "place", "guest", "doc_id", "text", edited.alias("edited"))

    copies = texts.select("part", "place", F.posexplode(F.array("text", "edited")).alias("copy", "text"))
    words = copies.select("part", "place", "copy", F.explode(F.split("text", r"\s+")).alias("word")).filter("word != ''")
    terms = words.groupBy("part", "place", "copy", F.xxhash64("word").alias("term")).agg(F.sum(F.length("word")).alias("weight"))
    pieces = terms.select("part", "place", "copy", F.inline(in_pieces(F.col("term"), F.col("weight"))))
    samples = pieces.groupBy("part", "place", "copy", F.pmod("piece", F.lit(slots)).alias("slot")).agg(
        F.min(draw(F.col("piece"), F.col("share"))).alias("least"))
    value = F.shiftleft("slot", 16).bitwiseOR(F.col("least").bitwiseAND(F.lit(0xFFFF)))
    prints = samples.groupBy("part", "place").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("copy") == c, value))).alias(name) for c, name in enumerate(("plain", "changed"))])

    none = F.array().cast("array<bigint>")
    about = texts.select("part", "place", "guest", "doc_id", F.length("text").cast("bigint").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"))
    both = about.join(prints, ["part", "place"], "left").withColumns(
        {"plain": F.coalesce("plain", none), "changed": F.coalesce("changed", none)})
    following = F.lead("plain").over(Window.partitionBy("part").orderBy("place"))
    return both.withColumn("following", following).filter(~F.col("guest")).select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("plain")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("plain"), F.col("changed")).alias("near_edited"),
        likeness(F.col("plain"), F.col("following")).alias("near_next"))

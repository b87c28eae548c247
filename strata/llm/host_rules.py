"""Quality rules for documents and for the hosts they come from.

Every document is measured once.  The measures decide the document's own rules,
and the failures are counted by host.  A host with few documents says little
about itself, so its failure rate is drawn towards the rate of all hosts: the
spread of the rates gives a beta prior, whose two parameters act as failures
and passes seen before.  Hosts whose rate is still too high lose all their
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.positions import source_key
from strata.llm.scratch import pin
from strata.operators.model import bounded_broadcast

#: White space between words, as a character class and as characters.
SPACE_CLASS, SPACES = r"[\x20\x09-\x0D]", " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when it occurs twice.
REPEAT_WORDS = 5

MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
#: Shares of symbols among word characters and of repeated lines among lines that count against a host.
MAX_SYMBOL_PERCENT, MAX_DUP_LINE_PERCENT = 10, 30
#: Failure rate, after shrinking, from which a host is rejected.
MAX_HOST_RATE = 0.5


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas read it."""
    return F.transform(F.array(value), use)[0]


def _repeated_starts(windows: Column) -> Column:
    """Positions of the windows that occur more than once, ascending."""
    pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def same(s: Column, i: Column, by: int) -> Column:
        return F.coalesce(F.get(s, i + by)["hash"] == F.get(s, i)["hash"], F.lit(False))

    again = let(pairs, lambda s: F.filter(
        F.transform(s, lambda x, i: F.when(same(s, i, -1) | same(s, i, 1), x["at"])), lambda at: at.isNotNull()))
    return F.sort_array(again)


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``REPEAT_WORDS`` words that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows_of(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - REPEAT_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(REPEAT_WORDS)]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, i + 1) - at, F.lit(REPEAT_WORDS))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    # Most texts repeat nothing, which the distinct count shows without sorting.
    count = let(let(hashes, windows_of), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), let(_repeated_starts(w), covered)).otherwise(F.lit(0)))
    return F.when(F.size(words) > REPEAT_WORDS, count).otherwise(F.lit(0))


def measure_documents(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """``doc_id, host`` and the measures of every whole text."""
    def without(text: Column, characters: str) -> Column:
        return F.length(F.translate(text, characters, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return (docs.select(F.col(id_column).alias("doc_id"), source_key(F.col(host_column)).alias("host"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .withColumns({"words": F.filter(F.split("text", SPACE_CLASS + "+"), lambda w: w != ""), "lines": lines})
            .select("doc_id", "host",
                    F.size("words").cast("bigint").alias("n_words"),
                    without(F.col("text"), SPACES).cast("bigint").alias("word_chars"),
                    (F.length("text") - without(F.col("text"), SYMBOLS)).cast("bigint").alias("n_symbols"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words")))


def judge_hosts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``host, host_rate, host_ok``: failure rates shrunk by an empirical beta prior.

    The prior's mean and weight follow from the mean and variance of the rates
    of all hosts (method of moments)."""
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("failures"))
    hosts = hosts.withColumn("rate", F.col("failures") / F.col("n"))
    spread = F.greatest(F.coalesce(F.var_samp("rate"), F.lit(0.0)), F.lit(1e-4))
    prior = hosts.agg(F.avg("rate").alias("mean"), spread.alias("spread")).withColumn(
        "weight", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0)))
    rate = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.join(F.broadcast(prior))  # one row
            .select("host", rate.alias("host_rate"), (rate <= max_rate).alias("host_ok")))


def apply_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        host_column: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate``.  A document fails by itself
    with under ``MIN_WORDS`` words or over ``MAX_REPEAT_PERCENT`` % repeated words;
    many symbols or repeated lines only count against its host.  NULL texts
    count as empty, documents without a host as one host, repeated rows each;
    other columns are ignored."""
    measured = measure_documents(docs, id_column, text_column, host_column)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = pin(measured.withColumn("base_failed", base_failed).withColumn(
        "failed", F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"))))
    return (measured.join(bounded_broadcast(judge_hosts(measured, max_host_rate)), "host")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("host_ok")).alias("kept"), "host_rate"))

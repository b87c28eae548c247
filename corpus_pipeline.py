"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``; its result is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import jobs, mixing, ngram_join, packing, personal_data, toxicity
from strata.llm.scratch import ScratchTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones of ``sf_dir``, does not reject."""
    return toxicity.remove_toxic(docs, jobs.learned_toxicity(spark, jobs.read(spark, sf_dir, "documents"), sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of equal length."""
    return packing.pack_documents(docs, jobs.word_tokenizer(), keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``."""
    tables = ScratchTables(spark)
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.write(name, stage(spark, docs, sf_dir))
    tables.drop_at_exit()
    return STAGES[-1][1](spark, docs, sf_dir)

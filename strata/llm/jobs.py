"""One runnable job per operator, over the tables of a folder.

Each job takes a session and the folder holding ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, and works on the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    fingerprints,
    host_rules,
    html_text,
    mixing,
    ngram_join,
    packing,
    personal_data,
    sharding,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The word-level vocabulary."""
    return tokenizer_path("word_bpe_49k.json")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return packing.pack_documents(read(spark, folder, "documents"), word_tokenizer())


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of equal row counts and equal mixture."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read(spark, folder, "documents"), word_tokenizer())


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, hosts included."""
    return host_rules.apply_quality_rules(read(spark, folder, "documents"))


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all, by checksum of the id."""
    return F.crc32(F.encode(F.col(id_column).cast("string"), "UTF-8")) % 5 == 0


def learned_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents that are not held out."""
    return toxicity.fit_toxicity(docs, read(spark, folder, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the rows held out from learning marked."""
    docs = read(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, learned_toxicity(spark, docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources to target weights takes of every document."""
    return mixing.plan_mix(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_documents(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return ngram_join.link_documents(read(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary and a piece model cut every document, and how well their tokens match."""
    return token_alignment.align_tokens(
        read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading whitened components of every embedding."""
    white = whitening.whiten(read(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("bigint"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner products with each fiftieth one."""
    return vector_search.search(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

import os

import corpus_pipeline


def test_stages_keep_columns_and_pack(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema
        docs = spark.createDataFrame(out.collect(), docs.schema)
        assert docs.count() > 50
    assert corpus_pipeline.run(spark, folder).agg({"length": "sum"}).first()[0] > 10000


def test_toxic_documents_are_rejected_without_labelled_ones_beside_them(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rejected = docs.join(corpus_pipeline.remove_toxic(spark, docs, folder), "doc_id", "left_anti").select(docs.columns)
    assert rejected.count() > 0
    assert corpus_pipeline.remove_toxic(spark, rejected, folder).count() == 0

import os

import pytest

@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def sample(spark):
    """Documents of the smallest sample folder, and of the one with NULLs."""
    root = os.environ["TEST_DATA_DIR"]
    return {name: spark.read.parquet(f"{root}/{name}/documents.parquet") for name in ("sf0.001", "odd")}


@pytest.fixture
def documents(spark):
    """Builds a table of documents; its further columns clash with names used inside."""
    def build(*texts, sources=None):
        rows = [(i, text, "en", sources[i] if sources else "a", 0, f"x{i}") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size int, shard string")
    return build

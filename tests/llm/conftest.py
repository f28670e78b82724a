import os

import pytest


@pytest.fixture(scope="session")
def byte_pairs() -> str:
    """Path of a public byte-pair vocabulary; its folder must be given by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """A few hundred documents with nulls, repeated texts and very long ones."""
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")

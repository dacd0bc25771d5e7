import os
from pathlib import Path

import pytest

from tests.llm.support import corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def folder_of(spark, tmp_path):
    """Write texts as the documents table in a temporary directory, and return the directory."""

    def write_documents(texts):
        corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_documents

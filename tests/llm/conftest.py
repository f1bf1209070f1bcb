import os

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from a {doc_id: text} dict or (doc_id, text) pairs."""

    def create_documents(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [
            (doc_id, text, "aa", "web", text and len(text) or None)
            for doc_id, text in pairs
        ]
        return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)

    return create_documents


@pytest.fixture(scope="session")
def sample_column(sample_dir):
    """Return a function that reads a sample table column into a dict keyed by the table's first column."""

    def read_column(table_name, column):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))

    return read_column


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of public tokenizer files")
    return os.environ["TOKENIZER_DIR"]

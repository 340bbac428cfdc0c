import duckdb
import pytest
from tokenizers import Tokenizer

from pharmalake.llm.queries import TOKENIZER_FILE
from pharmalake.llm.tokens import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def corpus_database(small_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    return connection

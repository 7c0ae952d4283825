"""Helpers for building small, fully synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.sources.storage import local_table

DOCS_SCHEMA = "doc_id long, text string"


def generate_words(n_words: int, seed: int, alphabet: str = "abcdefghij") -> list[str]:
    """Generate random words. Lists from different seeds have no significant n-gram overlap."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


LONG_TEXT = " ".join(generate_words(5_000, 99) * 50)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "1234 !?"),
    (5, "Repeated row, word for word."),
    (5, "Repeated row, word for word."),
    (6, "Repeated row, word for word."),
    (None, "A row without an id."),
    (7, LONG_TEXT),
    (8, "x" * 20_000),
    (9, "Ünïcödé 漢字 🙂 \x00 text"),
]


def make_docs(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0. Word lists are joined with spaces."""
    return local_table(
        spark,
        enumerate(" ".join(text) if isinstance(text, list) else text for text in texts),
        DOCS_SCHEMA,
    )


def make_edge_case_docs(spark: SparkSession, *extra_cols: str) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS``, with ``extra_cols`` set to "mine" to test column name collisions."""
    return (
        local_table(spark, EDGE_CASE_ROWS, DOCS_SCHEMA)
        .coalesce(2)
        .withColumns(dict.fromkeys(extra_cols, lit("mine")))
    )


def make_empty_docs(spark: SparkSession) -> DataFrame:
    """Create an empty documents DataFrame."""
    return local_table(spark, [], DOCS_SCHEMA)


def run_sql(query: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        return connection.sql(query).to_arrow_table()

"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from emberline.session import create_literal_df

# Names that could collide with the operators' temporary or output columns.
CONFLICTING_COLUMNS = "doc variant row score shard slot start kept copies size root found n_hit a.b".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from local rows and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, the `extra_ddl` columns and `CONFLICTING_COLUMNS`."""
    docs_df = table(spark, rows, f"doc_id long, text string{extra_ddl}")
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def apply_to_texts(spark: SparkSession, texts: list, column_fn) -> list:
    """Apply a column function to `texts` and return the results in input order."""
    docs_df = make_documents_df(spark, enumerate(texts))
    results = (
        docs_df.select("doc_id", column_fn("text").alias("value"))
        .toArrow()
        .sort_by("doc_id")
    )
    return results["value"].to_pylist()


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of `num_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words_of(text: str | None) -> list[bytes]:
    """Tokenize `text` into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the sample corpus tables and return the rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.sql(sql).fetchall()

"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from hoptrail.llm.statements import get_query_sql
from hoptrail.llm.tables import SCHEMAS
from hoptrail.sources.tables import table_path
from tests.support import get_physical_plan

SYLLABLES = "ba be ko ku la li ma mo na ne pa ri ro sa se ta ti va ve zu".split()


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(spark, texts):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with their index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df, *names: str):
    """Add columns with the given names, each set to the literal 'extra'."""
    return df.withColumns({name: lit("extra") for name in names})


def write_corpus(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_query_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's SQL in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(data_dir, "documents"))
        )
        return connection.sql(get_query_sql(query_name)).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_native_plan(df) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )

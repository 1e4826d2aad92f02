"""Helpers for building test data and comparing results."""

import io
import json
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hoptrail.functions.trace_json import JSON_NAMES
from hoptrail.plans.statements import get_query_sql
from hoptrail.session import overridden
from hoptrail.sources.tables import SCHEMAS, table_path

BASE_TIMESTAMP = datetime(2025, 3, 8, 12, tzinfo=timezone.utc)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def format_iso_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def trace(seq, trace_type, seconds=0.0, *, offset=0, **fields) -> dict:
    """Build a valid trace with both timestamps ``seconds`` after ``BASE_TIMESTAMP``. A SEND has no partition or offset."""
    location = (
        {} if trace_type == "SEND" else {"partition_no": 0, "record_offset": offset}
    )
    row = {
        "seq": seq,
        "record_ts": timestamp_at(seconds),
        "trace_id": f"t{seq}",
        "trace_type": trace_type,
        "topic": "orders",
    }
    return {
        **row,
        **location,
        "client_id": "app",
        "trace_date": format_iso_timestamp(timestamp_at(seconds)),
        **fields,
    }


def message(offset, seconds=0.0, correlation_id=None, **fields) -> dict:
    """Build a message ``seconds`` after ``BASE_TIMESTAMP``, in the same topic partition that ``trace`` uses."""
    headers = (
        []
        if correlation_id is None
        else [{"key": "correlation_id", "value": correlation_id.encode()}]
    )
    location = {"topic": "orders", "partition_no": 0, "record_offset": offset}
    return {
        **location,
        "record_ts": timestamp_at(seconds),
        "headers": headers,
        **fields,
    }


def record(row: dict) -> dict:
    """Serialise a trace as a topic record with a JSON value."""
    payload = {
        name: row[column]
        for column, name in JSON_NAMES.items()
        if row.get(column) is not None
    }
    return {
        "seq": row["seq"],
        "record_ts": row["record_ts"],
        "record_value": json.dumps(payload),
    }


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[name]))


def create_df(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the schema of the named standard table."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(tables_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all standard tables as Parquet. Tables with no rows given are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(tables_dir), name),
        )
    return str(tables_dir)


class StreamingFileSource:
    """A streaming source with one directory per standard table, to which files are added in order."""

    def __init__(self, tables_dir: Path):
        self.folder, self.files = str(tables_dir), 0
        for name in SCHEMAS:
            Path(table_path(self.folder, name)).mkdir(parents=True)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def deliver(
        self, name: str, rows: list[dict] | pa.Table, age: timedelta = timedelta()
    ) -> None:
        self.files += 1
        staging_path = Path(self.path(name), f".part-{self.files}")
        pq.write_table(
            rows if isinstance(rows, pa.Table) else create_arrow_table(name, rows),
            staging_path,
        )
        mtime = (BASE_TIMESTAMP - age).timestamp() + self.files
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(staging_path.with_name(f"part-{self.files}.parquet"))


def split_table(tables_dir: str, name: str, num_chunks: int) -> list[pa.Table]:
    """Split a table into consecutive chunks of equal size. Trailing chunks may be smaller."""
    table = pq.read_table(table_path(tables_dir, name))
    chunk_size = math.ceil(len(table) / num_chunks)
    return [table.slice(i * chunk_size, chunk_size) for i in range(num_chunks)]


def run_duckdb_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the standard tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def get_expected_result(tables_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB over the tables in a directory."""
    return run_duckdb_sql(tables_dir, get_query_sql(query_name))


def get_physical_plan(df) -> str:
    """Return the formatted physical plan of a DataFrame, including operator details."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query_df = df.select("*")
        query_df.collect()
    leaves = query_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_parquet_rows(directory: Path) -> int:
    """Return the total row count of all Parquet part files under a directory."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def collect_sorted_rows(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    arrays = [table[name] for name in columns or table.column_names]
    arrays = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrays
    ]
    rows = zip(*[column.to_pylist() for column in arrays])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(actual, expected: pa.Table) -> None:
    """Assert equal columns and rows, counting duplicates but ignoring row order. Floats are compared with a tolerance."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_counts = Counter(collect_sorted_rows(actual, *exact_cols))
    expected_counts = Counter(collect_sorted_rows(expected, *exact_cols))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), f"unexpected and missing rows of {exact_cols}"
    if float_cols:
        for left, right in zip(
            collect_sorted_rows(actual, *exact_cols, *float_cols),
            collect_sorted_rows(expected, *exact_cols, *float_cols),
        ):
            for a, b in zip(left[len(exact_cols) :], right[len(exact_cols) :]):
                assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                    left,
                    right,
                )

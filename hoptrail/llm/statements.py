"""Corpus queries that can be expressed in plain DuckDB SQL, assuming unique document ids."""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Load the SQL for a query. It reads from a view named ``documents``."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )

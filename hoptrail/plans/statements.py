"""Reference implementations of the exact queries in plain DuckDB SQL, not optimized for scale.

``sql/<query>.sql`` implements one query over views named after the tables. It may select from the
shared CTEs in ``sql/steps``. The tests compare each query with its reference SQL.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(_read_sql_files("sql"))


def get_query_sql(query_name: str) -> str:
    """Return a query's SQL, prefixed with the shared CTEs it depends on."""
    query_sql = _read_sql_files("sql")[query_name]
    available_ctes = _read_sql_files("sql/steps")
    required_ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in available_ctes and name not in required_ctes:
                collect_ctes(available_ctes[name])
                required_ctes[name] = available_ctes[name]

    collect_ctes(query_sql)
    if not required_ctes:
        return query_sql
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query_sql})"


def _read_sql_files(directory: str) -> dict[str, str]:
    sql_files = (
        entry
        for entry in files(__package__).joinpath(directory).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }

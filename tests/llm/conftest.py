from importlib.resources import files

import duckdb
import pytest


@pytest.fixture(scope="session")
def by_sql(small_dir):
    """Return a function that runs a ``mentionrank.llm`` SQL file and returns the sorted rows.

    Queries run in DuckDB against the small dataset.
    """
    connection = duckdb.connect()
    for table in ("documents", "pages", "labels", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")

    def run_query(name: str) -> list[tuple]:
        statement = files("mentionrank.llm").joinpath(f"{name}.sql").read_text()
        return sorted(connection.sql(statement).fetchall())

    return run_query

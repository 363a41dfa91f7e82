"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from importlib.resources import files


def get_sql_definition(query_name: str) -> str:
    """Return the SQL statement equivalent to `queries.<query_name>`, written against the tables of a data directory."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")

"""Reference SQL queries in the DuckDB dialect for validating corpus job results against a second engine."""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the named SQL statement, which reads the corpus tables as views of the same name."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")

"""DuckDB reference queries for the exact (non-approximate) parts of the corpus reports. Not designed to scale."""

from importlib import resources


def read_statement(name: str) -> str:
    """Return the contents of ``sql/<name>.sql``, a query against the ``documents`` table."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )

"""DuckDB SQL that states the results of the entry points a second time, plainly and without regard for scale.

The tests compare the two on small tables. Each statement lies in ``sql/<name>.sql`` beside its entry point, reads
the input tables by their names, and may write ``$other`` for the result of another statement.
"""

from functools import cache
from importlib import resources
from string import Template

from phenorisk.catalog import PACKAGES


@cache
def definitions() -> dict[str, Template]:
    """The text of every statement, by name."""
    files = (
        file
        for package in PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for file in files
    }


def build_statement(name: str) -> str:
    """One self-contained statement, with those that it builds on as subqueries."""
    text = definitions()[name]
    return text.substitute(
        {other: f"(\n{build_statement(other)})" for other in text.get_identifiers()}
    )

"""Access to the SQL statements kept beside the jobs they describe.

Several jobs carry a plain SQL statement of what they compute, written for an
embedded SQL engine over the same tables (each table a view under its own
name). The tests run both and compare; the statements also document each
job's semantics in a second language.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of `<name>.sql` inside `powerloom.<package>`."""
    return resources.files(f"powerloom.{package}").joinpath(f"{name}.sql").read_text()

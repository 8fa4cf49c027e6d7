"""Named end-to-end jobs over a folder of stored tables.

Each job module exposes functions ``job(spark, tables_dir) -> DataFrame``.
Some jobs have a reference SQL statement (DuckDB dialect, over the tables
registered as views under their names) in a ``.sql`` file of the same name
beside them; it states what the job returns and is used to test it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

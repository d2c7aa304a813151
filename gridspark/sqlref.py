"""Reference SQL kept beside the code it checks.

Some jobs have a plain SQL statement of what they return, written for DuckDB over the raw
tables registered as views under their names.  Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``gridspark.<package>``."""
    return resources.files(f"gridspark.{package}").joinpath(f"{name}.sql").read_text()

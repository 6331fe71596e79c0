"""Job definitions, with one package per subject area.

A *query* takes ``(spark, folder)``, reads the tables in that folder and returns a DataFrame. A
``run_*`` function also takes an output folder, writes results there and returns a report. If a query
can be expressed in SQL, its reference SQL is stored in the package's ``sql`` folder under the query's name.
"""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def find_query(subject: str, name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name in a subject's package."""
    package = import_module(f"{__package__}.{subject}")
    for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        query = getattr(import_module(module.name), name, None)
        if getattr(query, "__module__", None) == module.name:
            return query
    raise LookupError(f"{subject} has no query named {name}")


def expected_sql(subject: str, query_name: str) -> str:
    """Load a query's reference DuckDB SQL, which reads from views named after its input tables."""
    return (files(__package__) / subject / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )

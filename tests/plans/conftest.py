import pytest

from tabflow.runtime.session import run_concurrently
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small edge-case input tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def run_all(spark):
    """Return a function that runs queries and maps each one to its pandas result.

    Queries run concurrently because model fits spend much of their time waiting.
    """

    def run_queries(input_dir: str, *queries) -> dict:
        results = run_concurrently(
            spark, lambda query: query(spark, input_dir).toPandas(), queries
        )
        return dict(zip(queries, results))

    return run_queries

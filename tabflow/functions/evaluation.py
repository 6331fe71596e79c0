"""Control where the optimizer evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator that preserves its value but is opaque to the optimizer.

    Without the barrier, predicate pushdown inlines and re-evaluates the expression in each downstream filter.
    Constraint propagation also grows exponentially for expressions over many derived columns.
    """
    return explode_outer(array(expr))

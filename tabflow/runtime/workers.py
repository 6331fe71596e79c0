"""Reduce garbage collection overhead in Python workers that run thousands of short tasks."""

import gc
import sys
from collections.abc import Iterable
from functools import cache

from pyspark import RDD


def with_gc_freeze(rdd: RDD) -> RDD:
    """Call ``gc.freeze`` on workers so that GC skips imported libraries. The RDD's items are unchanged.

    A worker collects garbage after every task. Traversing NumPy, pandas and Arrow objects each time takes longer
    than a short task itself. Frozen objects are still freed by reference counting.
    """
    return rdd.mapPartitions(_freeze_gc_for_partition, preservesPartitioning=True)


def _freeze_gc_for_partition(items: Iterable) -> Iterable:
    _freeze_gc(len(sys.modules))
    return items


@cache
def _freeze_gc(n_modules: int) -> None:
    """Collect garbage and freeze live objects. Cached on ``n_modules``, so it reruns only after new imports."""
    gc.collect()
    gc.freeze()

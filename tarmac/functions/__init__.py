"""Column-level helpers: text standardization, parsing, clocks, delay measures and metrics."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def per_context(build: Callable[..., T]) -> Callable[..., T]:
    """Build a set of Column expressions once per SparkContext and reuse it.

    Column expressions are unresolved trees, so the same objects serve every DataFrame;
    building them costs thousands of Python-to-JVM calls, which this saves on every query.
    Arguments must be hashable (column names, not Columns).
    """
    cache: dict = {}

    @functools.wraps(build)
    def wrapper(*args):
        key = (id(SparkContext._active_spark_context), args)
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return wrapper

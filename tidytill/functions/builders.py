"""Helpers for functions that build one column expression from another."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate `build` to accept a Column or a column name as its first argument.

    Each expression node requires several JVM calls, and streaming jobs use the same large expressions
    in every micro-batch, so expressions built from a column name are cached per SparkContext.
    """

    @lru_cache(maxsize=128)
    def build_cached(_context: SparkContext, name: str, *args, **kwargs) -> Column:
        return build(F.col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: Column | str, *args, **kwargs) -> Column:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *args, **kwargs)
        return build(column, *args, **kwargs)

    return wrapper

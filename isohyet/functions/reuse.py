"""Caching for Column expressions that are expensive to build."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql.utils import get_active_spark_context


def reused[**Arguments, Built](
    build: Callable[Arguments, Built],
) -> Callable[Arguments, Built]:
    """Memoize a function that builds Column expressions, per Spark context. Its arguments must be hashable.

    Each expression node takes several JVM calls to build. Without caching, a streaming query would make
    thousands of these calls per micro-batch to rebuild identical columns.
    """

    @cache
    def cached_build(_context, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper

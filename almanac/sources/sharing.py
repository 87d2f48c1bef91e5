"""Cache intermediate results that are shared by multiple jobs in the same run."""

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from threading import Lock

from pyspark.sql import DataFrame

from almanac.sources.scratch import stored_result, temporary_tables

Compute = Callable[..., DataFrame]

_fetch_shared: ContextVar[Compute | None] = ContextVar("fetch_shared", default=None)


@contextmanager
def sharing_results() -> Iterator[None]:
    """Materialize each ``shared_result`` on first use inside the block, and delete it when the block exits.

    Jobs on other threads share the cache if they run in a copy of the block's context.
    """
    with temporary_tables():
        shared_context, lock = copy_context(), Lock()

        @cache
        def materialize_once(compute: Compute, *args: Hashable) -> DataFrame:
            # Run in this block's context so that the table outlives the first job to request it.
            return shared_context.run(stored_result(compute), *args)

        def get_or_compute(compute: Compute, *args: Hashable) -> DataFrame:
            with lock:
                return materialize_once(compute, *args)

        token = _fetch_shared.set(get_or_compute)
        try:
            yield
        finally:
            _fetch_shared.reset(token)


def shared_result(compute: Compute) -> Compute:
    """Memoize the decorated function by its arguments while inside a ``sharing_results`` block."""

    @wraps(compute)
    def wrapper(*args: Hashable) -> DataFrame:
        get_or_compute = _fetch_shared.get()
        return get_or_compute(compute, *args) if get_or_compute else compute(*args)

    return wrapper

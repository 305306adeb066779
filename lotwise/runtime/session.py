"""Spark session setup for the CLI, and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lotwise.runtime.limits import max_concurrent_steps

# These settings are optional: the library gives the same results in any session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and batches repeat the same plans, and the session has a single user.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "lotwise",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets the short stages of one step use cores that another leaves idle. Job groups and tags
    are inherited, so cancelling the caller's jobs cancels these too.
    """
    with ThreadPoolExecutor(max_concurrent_steps(spark)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]


def memoize(step: Callable[[], Any]) -> Callable[[], Any]:
    """Wrap ``step`` in a thread-safe cache: the first caller runs it while the others block."""
    cached_step, lock = cache(step), Lock()

    def get_result() -> Any:
        with lock:
            return cached_step()

    return get_result

"""SparkSession setup and session-level utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import cache
from time import monotonic, sleep
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single job generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ACTIONS_AT_ONCE = 16
_OBSERVATION_SECONDS = 60


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession.

    The master, memory and shuffle partition count come from `settings` or spark-submit. A local
    session defaults to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName("emberline")
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def observe_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Attach an aggregate as an observed metric, computed by the first action that reads all of `df`.

    Returns the DataFrame to run that action on, and a function that returns the value afterwards.
    """
    observation = Observation()

    def get_value() -> Any:
        # The metric arrives as a listener event, which may be dropped under load. It is also missing
        # if that part of the plan was pruned as empty. In both cases, fall back to a separate job.
        future = observation._jo.future()
        deadline = monotonic() + _OBSERVATION_SECONDS
        while not future.isCompleted() and monotonic() < deadline:
            sleep(0.005)
        if future.isCompleted():
            with suppress(Py4JJavaError):
                return observation.get["value"]
        return df.agg(aggregate).first()[0]

    return df.observe(observation, aggregate.alias("value")), cache(get_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=_ACTIONS_AT_ONCE) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

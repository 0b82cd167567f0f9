"""Helpers for asserting on the shuffle write metrics of a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from emberline import sizing
from emberline.session import temporary_settings

# Force the query plans for large inputs without key skew.
LARGE_UNSKEWED_INPUT_CONF = {
    sizing.SMALL_INPUT_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# A shuffled row of answers is about 100 bytes; a key plus a few numeric columns is about 25.
_WIDE_ROW_BYTES = 60


def _get_shuffle_write_metrics(spark: SparkSession) -> dict[int, tuple[int, int]]:
    """Return the shuffle records and bytes written by each stage of the current job group."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(
        spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = (
        scala_context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    )
    return {
        s.stageId(): (s.shuffleWriteRecords(), s.shuffleWriteBytes()) for s in stages
    }


@contextmanager
def no_wide_shuffle(spark: SparkSession, rows: int, but: int = 0) -> Iterator[None]:
    """Use large-input plans and assert that exactly `but` shuffles write `rows` or more wide rows."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", uuid4().hex)
    try:
        with temporary_settings(spark, LARGE_UNSKEWED_INPUT_CONF):
            yield
        metrics = _get_shuffle_write_metrics(spark).values()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert metrics
    wide_shuffles = [
        (n, size) for n, size in metrics if n >= rows and size > n * _WIDE_ROW_BYTES
    ]
    assert len(wide_shuffles) == but, wide_shuffles

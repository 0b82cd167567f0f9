"""Deduplicate submissions that are delivered more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate a stream by `submission_id`. State never expires, so delays don't affect results."""
    return deduplicate_within_batches(submissions).dropDuplicates(["submission_id"])


def deduplicate_within_batches(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions within each Arrow batch, without a shuffle.

    Streaming deduplication shuffles all duplicates before dropping any. Without this step, a
    producer stuck in a retry loop would create a hot key and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["submission_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return submissions.mapInArrow(deduplicate_batches, submissions.schema)

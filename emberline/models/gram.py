"""Distributed computation of weighted Gram matrices for least-squares fits."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_gram_matrices(
    df: DataFrame,
    numbers: Column,
    slots: Column,
    num_features: int,
    weights: Sequence[Column],
) -> np.ndarray:
    """Return the `num_features` by `num_features` Gram matrix X^T W X for each of `weights`.

    A row's feature vector is the dense array `numbers`, followed by the count of each index in
    `slots`. Each array must have a fixed length across rows, and no input may be null.

    Each task multiplies its rows in batches and emits only partial sums, so the output size
    depends on `num_features` rather than on the row count.
    """
    shape = (len(weights), num_features, num_features)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_grams = np.zeros(shape)
        for batch in batches:
            dense, slot_indices = (
                c.flatten().to_numpy().reshape(len(c), -1) for c in batch.columns[:2]
            )
            features = np.pad(dense, [(0, 0), (0, num_features - dense.shape[1])])
            np.add.at(
                features,
                (np.arange(len(features))[:, None], dense.shape[1] + slot_indices),
                1,
            )
            for gram, weight in zip(partial_grams, batch.columns[2:], strict=True):
                gram += (features.T * weight.to_numpy()) @ features
        nonzero_indices = np.flatnonzero(partial_grams)
        yield pa.record_batch(
            [nonzero_indices, partial_grams.flat[nonzero_indices]], ["cell", "value"]
        )

    weight_cols = (
        weight.cast("double").alias(f"weight_{i}") for i, weight in enumerate(weights)
    )
    entries = (
        df.select(numbers.alias("numbers"), slots.alias("slots"), *weight_cols)
        .mapInArrow(aggregate_partition, "cell LONG, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    matrices = np.zeros(shape)
    matrices.flat[entries["cell"].to_numpy()] = entries["value"].to_numpy()
    return matrices

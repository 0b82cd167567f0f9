"""Work on texts inside tasks, a block of a few megabytes at a time."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2 * 2**20
# The words of `tokenize`, for Spark's own functions.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Spark holds several copies of each Arrow batch outside its heap, so texts should go in small ones.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set up a session for work on texts, unless it already sets the size of Arrow batches."""
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def block_bounds(sizes: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about `block_size` in all. A larger row stays whole."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // block_size)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)])


def make_text_udf(
    name: str,
    compute: Callable[..., Sequence],
    result: str,
    block_bytes: int = BLOCK_BYTES,
    once: bool = False,
) -> Callable[..., Column]:
    """Make a function of text columns out of `compute`.

    `compute` gets a list of UTF-8 texts per column, with null as empty, and returns one value of
    the SQL type `result` per row. Its working memory follows `block_bytes`.

    Spark evaluates a function a second time to filter on its result. `once` prevents that, but also
    keeps all later filters from reaching the scan.
    """
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    def apply(*columns: pa.Array) -> pa.Array:
        columns = [column.fill_null(b"") for column in columns]
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
        )
        return pa.concat_arrays(
            pa.array(
                compute(*(column[low:high].to_pylist() for column in columns)),
                arrow_kind,
            )
            for low, high in block_bounds(sizes, block_bytes)
        )

    apply.__name__ = name
    function = arrow_udf(apply, kind)
    function = function.asNondeterministic() if once else function

    def on_columns(*texts: Column | str) -> Column:
        columns = (col(text) if isinstance(text, str) else text for text in texts)
        return function(*(column.cast("binary") for column in columns))

    return on_columns


class Tokens(NamedTuple):
    """The tokens of several texts; those of text `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of the tokens at `positions` belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def tokenize(texts: Sequence[bytes], marks: bytes = b"") -> Tokens:
    """Split texts into words: runs of digits, letters and anything beyond ASCII, A-Z lowered.

    Each of the punctuation characters in `marks` is a token by itself.
    """
    table = bytes(
        byte if byte > 127 or byte in marks or bytes([byte]).isalnum() else 0
        for byte in range(256)
    ).lower()
    joined = b"\0".join([b"", *texts, b""]).translate(table)
    data = np.frombuffer(joined, np.uint8)
    is_token = data != 0
    boundary = is_token[1:] != is_token[:-1]
    if marks:
        is_mark = np.frombuffer(
            joined.translate(bytes(b in marks for b in range(256))), bool
        )
        boundary |= is_mark[1:] | is_mark[:-1]
    starts = np.flatnonzero(boundary & is_token[1:])
    lengths = np.flatnonzero(boundary & is_token[:-1]) - starts
    buffers = [
        np.cumulative_sum(lengths, include_initial=True),
        joined.translate(None, b"\0"),
    ]
    values = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Tokens(values, np.searchsorted(starts, text_starts))

"""Pair each document with the next one in id order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    when,
)

from emberline.functions.draws import uniform
from emberline.llm.documents import document_key
from emberline.operators.samples import sample_by_random_key
from emberline.sizing import get_shuffle_partitions

_SAMPLES_PER_RANGE = 100


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `text` and `next_text`, the text of the next row in id order.

    The last row wraps around to the first, and null texts become empty strings. Null ids sort last,
    and rows with the same id are ordered by text. Texts are never truncated, extra columns are
    dropped, and empty input gives empty output.

    The texts are shuffled once, range-partitioned by id. Each range starts at an existing id, and
    that document is also replicated to the preceding partition.
    """
    keyed = docs.select(
        "doc_id", document_key()[0], coalesce("text", lit("")).alias("text")
    )
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(docs.sparkSession)
    ids = keyed.select("doc")
    sampled_ids = sample_by_random_key(
        ids, uniform(0, "ranges", "doc"), sample_size
    ).union(ids.agg(F.min("doc")))
    sorted_ids = sampled_ids.dropna().toArrow()["doc"].unique().sort()
    range_starts = sorted_ids[::_SAMPLES_PER_RANGE].to_pylist() or [0]

    boundaries = expr(f"array({', '.join(f'{start}L' for start in range_starts)})")
    steps = lit([1 << bit for bit in reversed(range(len(range_starts).bit_length()))])

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step) <= col("doc"), index + step
        ).otherwise(index)

    range_index = aggregate(steps, lit(0), binary_search_step)
    is_range_start = get(boundaries, "own") == col("doc")
    partitioned = keyed.withColumn("own", range_index).withColumn(
        "lent", explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
    )
    partitioned = partitioned.withColumn(
        "range", pmod(col("own") - col("lent"), lit(len(range_starts)))
    )
    partitioned = partitioned.repartitionById(len(range_starts), "range")
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy("lent", "doc", "text")
    )
    paired = partitioned.withColumn("next_text", next_text).filter(col("lent") == 0)
    return paired.select("doc_id", "text", "next_text")

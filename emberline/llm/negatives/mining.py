"""Training triples of an anchor, a positive, and a negative that scores just below the positive.

Rows of another label that score above the positive are often mislabelled positives, and rows far
below it teach nothing. So negatives come from a window under each positive's own score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from emberline.llm.documents import (
    from_sortable_id,
    top_n_per_key,
    to_sortable_id,
    run_staged_job,
)
from emberline.llm.negatives.index import TreeConfig, VectorIndex
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """How many `positives` an anchor gets and how many `negatives` each of those.

    A negative scores from `low_percent` to `high_percent` of its positive. A component x counts as
    floor(`scale` x), so that scores are whole numbers and ties are real.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie from 0 to 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Search all rows of `vec_id`, `embedding` and an integer `label`, for each anchor among them.

    A row's score is its inner product with the anchor. Higher scores come first, then smaller ids.
    The positives are the first rows with the anchor's label and another id. For each, the result
    has the first rows of other labels in its window: `anchor_id`, `positive_id`, `rank` from 1,
    `negative_id`, `positive_score` and `negative_score`. The search is exact.

    Rows with a null label, a null vector, or a null or non-finite component take no part. Nor do
    vectors of a scaled length from 2^31, whose scores might not fit 64 bits. Short and empty
    vectors count as padded with zeros. Repeated rows count once, a null id comes last, further
    columns are ignored, and without anchors the result is empty.
    """

    def compute() -> DataFrame:
        points = stage(_quantize_embeddings(embeddings, is_anchor, mining.scale))
        index = VectorIndex(_prune_duplicate_points(points, mining), shape)
        anchors = points.filter("is_anchor")

        unbounded = {"lows": lit([-_MAX_SCORE]), "highs": lit([_MAX_SCORE])}
        in_order = sort_array(collect_list(struct("rank", "id", "score")))
        nearest = index.best_rows(
            anchors.withColumns(unbounded), mining.positives, same_label=True
        )
        paired = anchors.join(
            nearest.groupBy("row").agg(in_order.alias("positives")), "row"
        )
        windows = {
            "lows": transform(
                "positives",
                lambda p: _percent_of_score(p.score, mining.low_percent, ceil),
            ),
            "highs": transform(
                "positives", lambda p: _percent_of_score(p.score, mining.high_percent)
            ),
        }
        probes = stage(paired.withColumns(windows))

        negatives = index.best_rows(probes, mining.negatives, same_label=False)
        owners = probes.select("row", col("id").alias("anchor"), "positives")
        positive = col("positives")[col("window").cast("int")]
        return negatives.join(owners, "row").select(
            from_sortable_id(col("anchor")).alias("anchor_id"),
            from_sortable_id(positive["id"]).alias("positive_id"),
            "rank",
            from_sortable_id(col("id")).alias("negative_id"),
            positive["score"].alias("positive_score"),
            col("score").alias("negative_score"),
        )

    return run_staged_job(embeddings.sparkSession, compute)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    # NaN is greater than any number.
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    usable = embeddings.filter(col("label").isNotNull() & is_finite).select(
        to_sortable_id("vec_id").alias("id"),
        col("label").cast("long"),
        transform("embedding", lambda x: floor(scale * x.cast("double"))).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )
    distinct = usable.groupBy("id", "label", "vector").agg(
        F.max("is_anchor").alias("is_anchor")
    )
    square = aggregate(
        "vector", lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    measured = distinct.withColumns(
        {"square": square, "row": monotonically_increasing_id()}
    )
    return measured.filter(col("square") < 2.0**62)


def _prune_duplicate_points(points: DataFrame, mining: MiningConfig) -> DataFrame:
    """All rows but those that are outranked, for any anchor, by enough copies of themselves.

    Rows of one label and vector always tie, so only those with the least ids can be returned. One
    more than the positives is needed, since one of them may be the anchor. A much repeated vector
    is thus scored a few times per anchor instead of once per copy, with the same result.
    """
    needed = max(mining.positives + 1, mining.negatives)
    hashed = points.withColumn("hash", xxhash64("label", "vector"))
    crowded = stage(
        hashed.groupBy("hash").count().filter(col("count") > needed).select("hash")
    )
    if crowded.isEmpty():
        return points
    copies, others = (
        lookup(hashed, crowded, "hash", how) for how in ("left_semi", "left_anti")
    )
    leading = top_n_per_key(copies, ["hash", "label", "vector"], ["id"], needed)
    return stage(others.select(points.columns).union(leading.select(points.columns)))


def _percent_of_score(score: Column, percent: int, rounded=floor) -> Column:
    return rounded(score.cast("decimal(19)") * percent / 100).cast("long")

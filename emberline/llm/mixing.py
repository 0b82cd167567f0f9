"""Resample sources to target weights using pivotal sampling (dependent rounding).

A source's target implies a fractional number of copies of each document. Rounding independently
would miss the target by a random amount. Instead, pairs of documents randomly exchange their
fractional parts until one is an integer (Deville and Tillé, 1998). Each step preserves both
documents' expected copies and the total word count. Small groups are sampled first, and each
group's undecided document moves up to the next level of an aggregation tree.

Everything runs as DataFrame expressions. Random draws are hash-based, so reruns are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from emberline.functions.draws import uniform
from emberline.llm.documents import (
    DOC_KEY,
    join_results,
    document_key,
    run_staged_job,
    temp_column_name,
)
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.storage.scratch import stage

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONTENT_COLUMNS = ("text", "source")

# The aggregation tree has a fan-in of 2 ** _LEVEL_BITS.
_LEVEL_BITS = 7


@dataclass(frozen=True)
class MixConfig:
    """Source weights and the output word budget, as a multiple of the corpus word count.

    No source is repeated more than `max_copies` times. Any budget above a source's cap is
    redistributed to the other sources by weight.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources get `default_weight`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = map_from_arrays(
            lit([*weights]), lit([*map(float, weights.values())])
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
        return sources.withColumn("weight", coalesce(weight, lit(default_weight)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_number(sources, "rank", [col("source").asc_nulls_last()])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit([*map(float, weights)])[index]).drop(
            "rank"
        )

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each row of `docs`, which must also have a `source` column.

    The result has `doc_id`, `source`, `size` in words, the source's `source_size` and `target`, and
    `copies`. A source's sampled word count is within half its largest document of its target.

    Null and empty texts have size 0 and get their source's sampling rate rounded down. Null is
    treated as a separate source. Duplicate rows are rounded together as one larger document. Extra
    columns are ignored, and empty input produces an empty plan.
    """
    return _build_plan(docs, config).drop(*DOC_KEY)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan_mix` specifies."""
    copies_col = temp_column_name()
    sampled = _build_plan(docs, config).filter(col("copies") > 0).groupBy(*DOC_KEY)
    joined = join_results(
        docs, sampled.agg(F.max("copies").alias(copies_col)), "inner", _CONTENT_COLUMNS
    )
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    def compute() -> DataFrame:
        size = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
        doc_sizes = stage(
            docs.select(
                "doc_id", "source", size.alias("size"), *document_key(_CONTENT_COLUMNS)
            )
        )
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = _with_targets(stage(config.weights(sources)), config)

        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct("source").alias("pool")
        rate = coalesce(try_divide("target", "source_size"), lit(0.0)).alias("rate")
        source_rates = targets.select(source_key, "source_size", "target", rate)
        doc_rates = lookup(doc_sizes.select("*", source_key), source_rates, "pool")
        rounded_up = _select_rounded_up_docs(
            doc_rates, doc_sizes.count(), config.seed
        ).withColumn("extra", lit(1))
        copies = floor("rate") + coalesce("extra", lit(0))
        joined = lookup(doc_rates, rounded_up, ["pool", *DOC_KEY])
        return joined.withColumn("copies", copies).drop("pool", "rate", "extra")

    return run_staged_job(docs.sparkSession, compute)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count by water-filling the budget, subject to its cap."""
    cap = col("source_size") * float(config.max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = (
            config.budget * total_words - capped_words
        ) / uncapped_weight
        prev_n_capped = n_capped


def _select_rounded_up_docs(doc_rates: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return the `pool` and key of each document whose fractional copy count is rounded up."""
    n_levels = max(1, -(-n_rows.bit_length() // _LEVEL_BITS))
    path = shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 1)
    fraction = col("rate") - floor("rate")
    undecided = (
        doc_rates.filter((fraction > 0) & (col("size") > 0))
        .groupBy("pool", *DOC_KEY)
        .agg(
            F.sum("size").alias("size"), (F.sum("size") * F.max(fraction)).alias("mass")
        )
        .select(
            "pool", struct(path.alias("path"), *DOC_KEY, "size", "mass").alias("open")
        )
    )

    selected_dfs = []
    for level in reversed(range(n_levels)):
        node_id = shiftright("open.path", 63 - level * _LEVEL_BITS)
        nodes = undecided.groupBy("pool", node_id).agg(
            sort_array(collect_list("open")).alias("units")
        )
        sampled = stage(
            nodes.select(
                "pool", _pivotal_sample(col("units"), seed, level).alias("end")
            )
        )
        selected_dfs.append(sampled.select("pool", inline("end.whole")))
        undecided = sampled.select("pool", "end.open")

    # The last undecided document of each source can't be paired, so round it to the nearest integer.
    selected_dfs.append(
        undecided.select("pool", "open.*").filter(2 * col("mass") >= col("size"))
    )
    return reduce(DataFrame.unionByName, selected_dfs).select("pool", *DOC_KEY)


def _pivotal_sample(units: Column, seed: int, level: int) -> Column:
    """Sample a node's documents, returning those rounded up (`whole`) and one undecided (`open`)."""

    def step(acc: Column, unit: Column) -> Column:
        return _pivotal_step(acc, unit, uniform(seed, f"trade-{level}", unit["path"]))

    initial_state = struct(units[0].alias("open"), F.slice(units, 1, 0).alias("whole"))
    return aggregate(F.slice(units, 2, F.size(units)), initial_state, step)


def _pivotal_step(state: Column, other: Column, draw: Column) -> Column:
    """Transfer mass between the undecided document and `other` until one is rounded up or down.

    A document's `mass` is its size times its probability of getting an extra copy.
    """
    current = state["open"]
    total_mass = current["mass"] + other["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = total_mass - least(total_mass, other["size"])

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("open"),
            concat(state["whole"], array(recipient)).alias("whole"),
        )
        donor_rounded_down = struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["whole"].alias("whole"),
        )
        return when(total_mass >= recipient["size"], recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    current_is_recipient = draw * (max_mass - min_mass) < current["mass"] - min_mass
    return when(current_is_recipient, transfer_mass(current, other)).otherwise(
        transfer_mass(other, current)
    )

"""Train the toxicity model's slur lexicon (any language) and score calibration on labelled documents."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    least,
    left,
    lit,
    max_by,
    struct,
    xxhash64,
)

from emberline.functions.draws import uniform
from emberline.llm.blocks import BLOCK_BYTES, block_bounds
from emberline.llm.toxicity import grammar
from emberline.llm.toxicity.scoring import (
    KNOWN_SLUR_WEIGHT,
    STEM_LENGTHS,
    ToxicityModel,
    lexicon_entries,
    tokenize_with_punctuation,
    score_features,
    toxicity,
)
from emberline.operators.joins import lookup
from emberline.operators.samples import sample_by_random_key
from emberline.storage.scratch import job_scratch, stage

# A lexicon entry gets one vote per occurrence in a text, up to this cap.
_MAX_VOTES_PER_TEXT = 3
# Minimum votes from toxic texts for a new entry, and their minimum share of its total votes.
_MIN_VOTES = 4
_MIN_PRECISION = 0.55
# Cap how often a text's weight is halved, so floating-point vote sums are exact in any order.
_MAX_HALVINGS = 30
# Strength of the prior on a known slur's weight, as a pseudo-count of votes.
_PRIOR_VOTES = 4
# Strength of the L2 regularization towards the default coefficients.
_RIDGE_PENALTY = 0.2


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most `sample_size` of the documents whose `doc_id` has a `toxic` label.

    Words and stems that occur mostly in toxic texts are candidates for a greedy cover of those
    texts. Selection runs in Spark, and only the selected entries are collected to the driver.
    Sampling is hash-based, so refits are deterministic.

    Null labels and texts are skipped, and identical texts are deduplicated. Conflicting labels
    resolve to toxic. Returns the default model if there is no labelled text.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    sampled_labels = sample_by_random_key(
        doc_labels, uniform(0, "labels", "doc_id"), sample_size
    )
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    with job_scratch(docs.sparkSession):
        sample = labelled.groupBy(col("text").cast("binary").alias("text"))
        sample = stage(sample.agg(F.max("toxic").alias("toxic")))
        slurs = _learn_slurs(sample)
        scored = sample.select(
            "toxic", toxicity("text", ToxicityModel(slurs)).alias("judged")
        )
        label_counts = (
            scored.groupBy("toxic", "judged.evidence", "judged.n_tokens")
            .count()
            .toArrow()
        )
    return ToxicityModel(slurs, _fit_logistic_regression(label_counts))


def _learn_slurs(sample: DataFrame) -> dict[str, float]:
    block_votes = sample.mapInArrow(
        _count_votes, "entry string, votes long, toxic long, texts long"
    )
    votes = block_votes.groupBy("entry").agg(
        *(F.sum(c).alias(c) for c in ("votes", "toxic", "texts"))
    )
    votes = votes.withColumn("clean", col("votes") - col("toxic"))
    is_known = col("entry").isin(grammar.KNOWN_SLURS)
    is_candidate = (col("texts") > 1) & _meets_thresholds(col("toxic"))
    candidates = stage(
        votes.filter(is_known | is_candidate).select("entry", "toxic", "clean")
    )

    slurs = dict(ToxicityModel().slurs)
    selected = set()
    for entry, toxic, clean in candidates.filter(is_known).collect():
        selected.add(entry)
        slurs[entry] = (toxic + _PRIOR_VOTES * KNOWN_SLUR_WEIGHT) / (
            toxic + clean + _PRIOR_VOTES
        )
    toxic_texts = sample.filter(col("toxic") == 1).withColumn("name", xxhash64("text"))
    entry_counts = toxic_texts.mapInArrow(
        _list_entries, "name long, entry string, count long"
    )
    occurrences = stage(lookup(entry_counts, candidates, "entry", "inner"))

    while best_entries := _greedy_cover_round(occurrences, selected).collect():
        for *_, entry, toxic, clean in sorted(best_entries, reverse=True):
            if not any(
                entry in _entry_stems(other) or other in _entry_stems(entry)
                for other in selected
            ):
                selected.add(entry)
                slurs[entry] = toxic / (toxic + clean + 1)
    return slurs


def _greedy_cover_round(occurrences: DataFrame, selected: Collection[str]) -> DataFrame:
    """Run one greedy cover round, in which each toxic text votes only for its best eligible entry.

    Each occurrence of a `selected` entry halves a text's weight, so the benign words in a heavily
    duplicated toxic text lose support once its slurs are selected. Entries that overlap a selected
    one are ineligible, so no word matches two entries.
    """
    entry, count = col("entry"), col("count")
    n_covered = F.sum(count * entry.isin(*selected).cast("int")).over(
        Window.partitionBy("name")
    )
    vote = least(count, lit(_MAX_VOTES_PER_TEXT)) / F.pow(
        2, least(n_covered, lit(_MAX_HALVINGS))
    )
    is_eligible = ~entry.isin(
        *selected, *{stem for other in selected for stem in _entry_stems(other)}
    )
    for length in STEM_LENGTHS:
        stems = [other for other in selected if other[length:] == "*"]
        is_eligible &= ~concat(left(entry, lit(length)), lit("*")).isin(stems)
    weighted_votes = occurrences.withColumn("vote", vote).filter(is_eligible)

    totals = weighted_votes.groupBy("entry", "clean").agg(
        F.sum("vote").alias("support")
    )
    supported = stage(totals.filter(_meets_thresholds(col("support"))).drop("clean"))
    supported_votes = lookup(weighted_votes, supported, "entry", "inner")
    score = (col("support") * _precision(col("support")) ** 2).alias("merit")
    rank_key = struct(score, F.length(entry).alias("length"), entry, "toxic", "clean")
    best_per_text = supported_votes.groupBy("name").agg(
        F.max(rank_key).alias("choice"), max_by("vote", rank_key).alias("vote")
    )
    best_totals = (
        best_per_text.groupBy("choice")
        .agg(F.sum("vote").alias("backing"))
        .select("*", "choice.*")
    )
    return best_totals.filter(_meets_thresholds(col("backing"))).select("choice.*")


def _precision(toxic_votes: Column) -> Column:
    return toxic_votes / (toxic_votes + col("clean") + 1)


def _meets_thresholds(toxic_votes: Column) -> Column:
    return (toxic_votes >= _MIN_VOTES) & (_precision(toxic_votes) >= _MIN_PRECISION)


def _entry_stems(entry: str) -> set[str]:
    """Return the wildcard stems that are prefixes of `entry`."""
    letters = entry.removesuffix("*")
    return {f"{letters[:length]}*" for length in STEM_LENGTHS if length <= len(letters)}


def _fit_logistic_regression(label_counts: pa.Table) -> tuple[float, float, float]:
    """Fit a logistic regression with damped Newton steps, regularized towards the default model."""
    label_counts = label_counts.sort_by(
        [(name, "ascending") for name in label_counts.column_names]
    )
    toxic, evidence, n_tokens, n_texts = (
        column.to_numpy() for column in label_counts.columns
    )
    features = score_features(evidence, n_tokens)
    coefficients = prior = np.array(ToxicityModel().coefficients)
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (n_texts * (probs - toxic)) + _RIDGE_PENALTY * (
            coefficients - prior
        )
        hessian = (
            features.T * (n_texts * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, 2 * np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def _iter_entry_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (block, entries, row indices, entry indices, counts) for each block and entry form."""
    for batch in batches:
        for start, end in block_bounds(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            block = batch[start:end]
            tokens, offsets = tokenize_with_punctuation(block["text"].to_pylist())
            row_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
            for form in lexicon_entries(tokens.dictionary):
                entries = form.dictionary_encode()
                entry_idx = entries.indices.fill_null(-1).to_numpy()[
                    tokens.indices.to_numpy()
                ]
                pair_keys = (entry_idx.astype(np.int64) * len(block) + row_idx)[
                    entry_idx >= 0
                ]
                pair_keys, counts = np.unique(pair_keys, return_counts=True)
                yield block, entries.dictionary, pair_keys % len(
                    block
                ), pair_keys // len(block), counts


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, entries, row_idx, entry_idx, counts in _iter_entry_counts(batches):
        votes = np.minimum(counts, _MAX_VOTES_PER_TEXT)
        is_toxic = block["toxic"].to_numpy()[row_idx]
        sums = {"votes": votes, "toxic": votes * is_toxic, "texts": is_toxic}
        sums = {
            name: np.bincount(entry_idx, weights, len(entries))
            for name, weights in sums.items()
        }
        yield pa.record_batch(
            {"entry": entries} | {n: s.astype(np.int64) for n, s in sums.items()}
        )


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, entries, row_idx, entry_idx, counts in _iter_entry_counts(batches):
        text_hashes = block["name"].take(row_idx)
        yield pa.record_batch(
            {"name": text_hashes, "entry": entries.take(entry_idx), "count": counts}
        )

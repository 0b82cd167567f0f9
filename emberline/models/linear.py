"""Feature encoding and scoring for linear models of survey answers.

A fitted model is a list of coefficients. It is stored as JSON and applied as column expressions, so
scoring needs no Python on the executors. String columns are encoded with array functions, which
also keeps codegen from fusing all features into one method too large for the JVM to compile.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from typing import Any

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    expr,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    substring,
    transform,
    xxhash64,
)

from emberline import schemas
from emberline.errors import DataQualityError

_CLIP_STDDEVS = 4

# Each string value is hashed into this many slots, so two values that collide in one slot can
# still be distinguished by the other.
_SLOTS_PER_TEXT = 2


def is_held_out() -> Column:
    """Return whether a respondent is in the 20% holdout set, which no model is trained on."""
    return substring("respondent_id", -1, 1).isin("0", "1")


@dataclass(frozen=True)
class Encoding:
    """Encodes answers as non-null features.

    `numbers` maps each numeric column to its mean and clip limit. Its feature is the mean-centred
    value, with nulls set to 0 and outliers clipped to the limit.
    The string columns in `texts` are hashed into `text_slots` additional features, so every value
    is represented regardless of cardinality.
    """

    numbers: Mapping[str, Sequence[float]]
    texts: Sequence[str]
    text_slots: int = 256

    @classmethod
    def learn(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> "Encoding":
        """Fit an encoding, computing the means and clip limits from the training data."""
        string_cols = [
            name
            for name in feature_cols
            if schemas.ANSWERS[name].dataType == schemas.STRING
        ]
        numeric_cols = [name for name in feature_cols if name not in string_cols]
        return cls(_compute_means_and_clip_limits(train_df, numeric_cols), string_cols)

    def numeric_features(self) -> Column:
        """Return the numeric features, which come first in the feature vector, as an array."""
        return expr(f"array({', '.join(self._distances())})")

    def slots(self) -> Column:
        """Return the zero-based indices of the hashed features that a row's strings increment."""
        return transform(
            self._terms(), lambda term: pmod(F.hash(term), self.text_slots)
        )

    def add_features(self, df: DataFrame) -> DataFrame:
        """Add `features` as a sparse vector. `HashingTF` assigns the same indices as `slots`."""
        temp_cols = {
            "_numbers": array_to_vector(self.numeric_features()),
            "_terms": self._terms(),
        }
        hasher = HashingTF(
            numFeatures=self.text_slots, inputCol="_terms", outputCol="_texts"
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", "_texts"], outputCol="features"
        )
        hashed_df = hasher.transform(df.withColumns(temp_cols))
        return assembler.transform(hashed_df).drop(*temp_cols, "_texts")

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of the features and `weights` without building the vector."""
        weight_iter = iter(weights)
        numeric_sum = expr(
            " + ".join(f"{next(weight_iter)!r}D * {term}" for term in self._distances())
        )
        slot_weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in weight_iter)})"
        )
        return numeric_sum + aggregate(
            self.slots(), lit(0.0), lambda acc, slot: acc + slot_weights[slot]
        )

    def _distances(self) -> list[str]:
        return [
            f"greatest(least(nvl({name} - {mean!r}D, 0), {limit!r}D), -{limit!r}D)"
            for name, (mean, limit) in self.numbers.items()
        ]

    def _terms(self) -> Column:
        salted_cols = product(self.texts, range(_SLOTS_PER_TEXT))
        return array(
            *(xxhash64(lit(f"{name}:{salt}"), name) for name, salt in salted_cols)
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with named outputs that share one encoding.

    `scores` maps each output column to its intercept followed by one weight per feature.
    """

    encoding: Encoding
    scores: Mapping[str, Sequence[float]]

    def add_scores(self, df: DataFrame) -> DataFrame:
        """Add one column per score."""
        return df.withColumns(
            {
                name: intercept + self.encoding.weighted_sum(weights)
                for name, (intercept, *weights) in self.scores.items()
            }
        )

    def to_document(self) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "LinearModel":
        """Deserialise a model from the output of `to_document`."""
        return cls(Encoding(**document["encoding"]), document["scores"])


def _compute_means_and_clip_limits(
    train_df: DataFrame, numbers: Sequence[str]
) -> dict[str, list[float]]:
    values_df = train_df.select(posexplode(array(*numbers)))
    moments = values_df.groupBy("pos").agg(avg("col"), stddev_pop("col")).collect()
    if not moments:
        raise DataQualityError("there are no rows to train on")
    return {
        numbers[pos]: [mean or 0.0, _CLIP_STDDEVS * (stddev or 0.0)]
        for pos, mean, stddev in sorted(moments)
    }

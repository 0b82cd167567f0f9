"""Tests for column expressions, checked against plain Python results."""

import math
import sys
from collections import Counter
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from emberline.functions import draws, months, numeric, text
from emberline.session import temporary_settings
from tests.rows import make_df, values


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values of one SQL type."""

    def apply_function(func, sql_type: str, inputs: list) -> list:
        df = make_df(spark, f"x {sql_type}", [(x,) for x in inputs])
        return values(df.select(func(df.x)))

    return apply_function


def test_bucketize_uses_right_closed_intervals(apply):
    numbers = [0, 0.1, 2, 2.1, 5, 6, None]
    buckets = apply(lambda x: numeric.bucketize(x, (0, 2, 5), "ab"), "DOUBLE", numbers)
    assert buckets == [None, "a", "a", "b", "b", None, None]


def test_clamp_preserves_nulls(apply):
    clamped = apply(lambda x: numeric.clamp(x, 0, 1), "DOUBLE", [-1, 0.5, 2, None])
    assert clamped == [0, 0.5, 1, None]


def test_round_half_even_matches_numpy(apply):
    numbers = [thousandths / 1000 for thousandths in range(-2000, 2000, 5)]
    rounded = apply(lambda x: numeric.round_half_even(x, 2), "DOUBLE", numbers)
    assert rounded == np.round(numbers, 2).tolist()


def test_casefold_matches_python_for_all_cased_letters(apply):
    chars = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    cased = [f"a{char}Z" for char in chars if char.casefold() != char.upper()]
    texts = [*cased, "Großvenn", "GROSSVENN", " ΟΔΟΣ ", "ﬃ ß", ""]
    assert apply(text.casefold, "STRING", [*texts, None]) == [
        *map(str.casefold, texts),
        None,
    ]


def test_unpack_list_splits_on_pipes_only(apply):
    unpacked = apply(text.unpack_list, "STRING", ["a|b|a", "a, b", " a|", None])
    assert unpacked == [["a", "b"], ["a, b"], [" a", ""], None]


def test_unknown_values_keep_their_text_and_have_null_ordinal(apply):
    inputs = ["a", "A", None]
    assert apply(
        lambda x: text.to_display_label(x, {"a": "one"}), "STRING", inputs
    ) == ["one", "A", None]
    assert apply(lambda x: text.ordinal_position(x, ["b", "a"]), "STRING", inputs) == [
        2,
        None,
        None,
    ]


def test_zero_pad_does_not_truncate(apply):
    assert apply(lambda x: text.zero_pad(x, 6), "LONG", [1, 1234567]) == [
        "000001",
        "1234567",
    ]


def test_number_display_formats(apply):
    assert apply(text.count_text, "LONG", [0, 1500000]) == ["0", "1.500.000"]
    assert apply(text.percent_text, "DOUBLE", [27.0, 0.04]) == ["27.0%", "0.0%"]
    assert apply(text.thousands_text, "DOUBLE", [1234400.0]) == ["$1234k"]
    assert apply(text.points_text, "DOUBLE", [2.46, -0.3]) == ["+2.5 pp", "-0.3 pp"]


def test_month_number_parses_only_well_formed_labels(apply):
    malformed = [
        "2026-1",
        "2026-13",
        "2026-00",
        "2026-01\n",
        " 2026-01",
        "٢٠٢٦-01",
        "open",
        None,
    ]
    labels = ["2025-12", "0001-01", *malformed]
    round_trip = apply(
        lambda x: months.month_label(months.month_number(x)), "STRING", labels
    )
    assert round_trip == ["2025-12", "0001-01"] + [None] * len(malformed)


@pytest.mark.parametrize("ends", [("2026-02", "2026-01"), ("2026-1", "2026-02")])
def test_calendar_rejects_reversed_or_malformed_bounds(ends):
    with pytest.raises(ValueError):
        months.Calendar.between(*ends)


def test_utc_date_ignores_session_time_zone(spark, apply):
    timestamps = [
        datetime(2026, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = apply(months.utc_date, "TIMESTAMP", timestamps)
    assert dates == [date(2026, 1, 1), date(1969, 12, 31)]


def test_random_draws_are_uniform_and_independent_across_streams(spark):
    streams = [(1, "a"), (1, "b"), (2, "a")]
    samples_df = spark.range(20_000).select(
        *(draws.uniform(*stream, "id") for stream in streams)
    )
    samples = np.array(samples_df.collect())
    assert ((0 <= samples) & (samples < 1)).all()
    assert (
        np.abs(np.sort(samples, axis=0).T - np.linspace(0, 1, len(samples))).max()
        < 0.015
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(3)).max() < 0.03


def test_choice_frequencies_match_weights(spark):
    grid_df = spark.range(1000).select(((col("id") + 0.5) / 1000).alias("draw"))
    weighted_col = draws.weighted_choice(
        grid_df.draw, {"a": lit(2.0), "b": 0.0, "c": 6.0}
    )
    assert Counter(values(grid_df.select(weighted_col))) == {"a": 250, "c": 750}
    uniform_counts = Counter(
        values(grid_df.select(draws.uniform_choice(grid_df.draw, "abcd")))
    )
    assert uniform_counts == dict.fromkeys("abcd", math.ceil(1000 / 4))

"""Tests that incremental merges match a full rebuild regardless of batching, order or replays."""

import pytest
from pyspark.sql.functions import col

from emberline.plans import risk_figures
from emberline.sources.tables import DataFolder
from tests import rows
from tests.rows import collect_by_key, values


@pytest.fixture(params=["oldest_first", "newest_first"])
def loads_with_a_repeat(request):
    def split_feed(feed_df, timestamp_col: str, cutoff_day: float):
        is_recent = col(timestamp_col) >= rows.day_offset(cutoff_day)
        in_first_batch = is_recent if request.param == "newest_first" else ~is_recent
        return [
            feed_df.filter(in_first_batch),
            feed_df.filter(~in_first_batch),
            feed_df.filter(in_first_batch),
        ]

    return split_feed


@pytest.fixture
def data(spark, messy_dir):
    return DataFolder(spark, messy_dir)


class TestCompanyRisk:
    @pytest.fixture
    def store(self, spark, output):
        respondent_rows = [
            rows.make_respondent(n, company, n + 1.0)
            for n, company in enumerate("AABC")
        ]
        store = risk_figures.CompanyRiskStore(spark, output)
        store.initialise(rows.table(spark, "respondents", respondent_rows))
        assert store.threshold() == 3.25
        return store

    @pytest.fixture
    def move(self, spark):
        """Return an update that moves company C's only respondent to A with a low score.

        This is the only respondent flagged as high risk before the update.
        """
        return rows.table(
            spark, "response_feed", [rows.submission(1, 3, company_id="A", score=1)]
        )

    def _assert_moved(self, store):
        metrics = collect_by_key(store.read(), "company_id", "respondents", "risk_rate")
        assert (store.threshold(), metrics) == (2.25, {"A": (3, 0), "B": (1, 1)})

    def test_threshold_change_recomputes_flags_for_unchanged_respondents(
        self, store, move
    ):
        for _ in range(2):
            store.merge(move)
            self._assert_moved(store)

    def test_retry_completes_partially_failed_merge(self, store, move, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(risk_figures, "histogram_quantiles", None)
            store.merge(move)
        assert store.threshold() == 3.25
        store.merge(move)
        self._assert_moved(store)

"""Company risk metrics maintained incrementally from a feed of submissions.

The population is stored as an append-only ledger. A respondent is inserted with weight +1, and a
newer submission retracts the old row by appending it with weight -1. Metrics are sums over the
ledger, so each load only adds its own deltas. When the threshold changes, only rows with scores
between the old and new thresholds are reread, because no other row's risk flag can change.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from emberline.operators.groups import get_latest_per_key
from emberline.operators.quantiles import histogram_quantiles
from emberline.operators.risk import RISK_QUANTILE, meets_threshold
from emberline.operators.validation import (
    filter_valid_rows,
    submission_rejection_reason,
)
from emberline.plans.merges import newer_records
from emberline.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    SUBMISSION_ORDER,
    TIMESTAMP,
    record,
)
from emberline.session import create_literal_df
from emberline.storage.incremental import AppendTable
from emberline.storage.releases import (
    new_release,
    read_document,
    list_published_versions,
)
from emberline.storage.scratch import job_scratch

_PERSON = record(
    respondent_id=STRING,
    company_id=STRING,
    burnout_score=DOUBLE,
    submitted_at=TIMESTAMP,
    submission_id=LONG,
)
_ENTRY = record(_PERSON, weight=INT)
_KEY = ["respondent_id"]
_SCORES = record(value=DOUBLE, count=LONG)
_TOTALS = record(company_id=STRING, respondents=LONG, flagged=LONG, score_sum=DOUBLE)


class _LedgerAggregates(NamedTuple):
    """Snapshot of the ledger's aggregates as of `ledger_version`."""

    ledger_version: int
    threshold: float | None
    scores: DataFrame
    totals: DataFrame


class CompanyRiskStore:
    """Incrementally maintained headcount, high-risk rate and mean score per company."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._figures_folder = f"{folder}/figures"
        self._start_folder = f"{folder}/starting_figures"
        # Sorting by score enables data skipping when reading the rows between two thresholds.
        self._ledger = AppendTable(
            spark, f"{folder}/ledger", _ENTRY, _KEY, ["burnout_score"]
        )

    def initialise(self, respondents: DataFrame) -> None:
        """Store the initial population and its metrics if they don't already exist."""
        self._ledger.initialise(respondents.withColumn("weight", lit(1)))
        self._catch_up()

    def merge(self, submissions: DataFrame) -> None:
        """Upsert the latest valid submission for each respondent."""
        valid_df = filter_valid_rows(submissions, submission_rejection_reason()).select(
            _PERSON.names
        )
        inserted_df = (
            self._ledger.read(valid_df).filter("weight = 1").select(_PERSON.names)
        )
        matched_df = inserted_df.join(
            valid_df.select(_KEY).distinct(), _KEY, "left_semi"
        )
        current_df = get_latest_per_key(matched_df, _KEY, SUBMISSION_ORDER)
        ledger_entries = array(
            struct(*_PERSON.names, lit(1).alias("weight")),
            col("stored").withField("weight", lit(-1)),
        )
        upserts_df = newer_records(valid_df, current_df, _KEY, SUBMISSION_ORDER)
        self._ledger.append(
            upserts_df.select(inline(ledger_entries)).filter("weight IS NOT NULL")
        )
        self._catch_up()

    def threshold(self, at_start: bool = False) -> float | None:
        """Return the current high-risk score threshold, or the initial one if `at_start` is set."""
        return self._stored(at_start).threshold

    def read(self, at_start: bool = False) -> DataFrame:
        """Return a snapshot of the current or initial metrics, unaffected by later loads."""
        return self._stored(at_start).totals.selectExpr(
            "company_id",
            "respondents",
            "flagged / respondents AS risk_rate",
            "score_sum / respondents AS burnout_avg",
        )

    def _stored(self, at_start: bool = False) -> _LedgerAggregates:
        spark = self._spark
        versions = list_published_versions(self._spark, self._start_folder)
        if not at_start:
            versions += list_published_versions(spark, self._figures_folder)
        if not versions:
            empty_dfs = (
                create_literal_df(spark, [], schema) for schema in (_SCORES, _TOTALS)
            )
            return _LedgerAggregates(0, None, *empty_dfs)
        folder = versions[-1].path
        return _LedgerAggregates(
            **read_document(spark, folder, "state"),
            scores=spark.read.schema(_SCORES).parquet(f"{folder}/scores.parquet"),
            totals=spark.read.schema(_TOTALS).parquet(f"{folder}/totals.parquet"),
        )

    def _catch_up(self) -> None:
        """Apply unprocessed ledger rows to the aggregates, including any from an interrupted run."""
        previous = self._stored()
        version = self._ledger.version()
        if previous.ledger_version == version:
            return
        new_entries_df = self._ledger.added_since(previous.ledger_version)
        folder = self._figures_folder if previous.ledger_version else self._start_folder
        with job_scratch(self._spark), new_release(self._spark, folder) as release:
            histogram_df = _sum_by_key(
                previous.scores.union(new_entries_df.select("burnout_score", "weight"))
            )
            release.write("scores", histogram_df.filter("count > 0"))
            (threshold,) = histogram_quantiles(release.read("scores"), [RISK_QUANTILE])

            old_threshold = (
                threshold if previous.threshold is None else previous.threshold
            )
            totals_df = previous.totals.union(
                _compute_ledger_deltas(new_entries_df, old_threshold)
            )
            if old_threshold != threshold:
                totals_df = totals_df.union(
                    _compute_flag_corrections(
                        self._ledger.read(), old_threshold, threshold
                    )
                )
            release.write("totals", _sum_by_key(totals_df).filter("respondents > 0"))
            release.write_document(
                "state", {"ledger_version": version, "threshold": threshold}
            )


def _sum_by_key(df: DataFrame) -> DataFrame:
    key, *measures = df.columns
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in measures))


def _weighted_risk_flag(threshold: float | None) -> Column:
    return col("weight") * meets_threshold(threshold).cast("int")


def _compute_ledger_deltas(ledger_df: DataFrame, threshold: float | None) -> DataFrame:
    """Return each ledger row's contribution to its company's totals."""
    return ledger_df.select(
        "company_id",
        "weight",
        _weighted_risk_flag(threshold),
        expr("weight * burnout_score"),
    )


def _compute_flag_corrections(
    ledger_df: DataFrame, old_threshold: float, new_threshold: float
) -> DataFrame:
    """Return the flagged-count deltas that a threshold change causes for rows already counted."""
    affected_df = ledger_df.filter(
        col("burnout_score").between(
            min(old_threshold, new_threshold), max(old_threshold, new_threshold)
        )
    )
    return affected_df.select(
        "company_id",
        lit(0),
        _weighted_risk_flag(new_threshold) - _weighted_risk_flag(old_threshold),
        lit(0.0),
    )

"""The report's six filters. A view is the subset of respondents that match a filter selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from emberline.functions.text import to_display_label
from emberline.operators.groups import add_row_number
from emberline.operators.joins import lookup
from emberline.operators.quality import value_counts
from emberline.storage.scratch import stage_if_large
from emberline.vocabulary import STATUS_LABELS

# Maps each respondent-level filter to the answer column it applies to.
ANSWER_FILTERS = {
    "company_sizes": "company_size",
    "job_roles": "job_role",
    "work_modes": "work_mode",
    "burnout_levels": "burnout_level",
}


@dataclass(frozen=True)
class FilterSelection:
    """The selected values for each filter. None or an empty list disables the filter."""

    company_sizes: Sequence[str] | None = None
    job_roles: Sequence[str] | None = None
    work_modes: Sequence[str] | None = None
    countries: Sequence[str] | None = None
    burnout_levels: Sequence[str] | None = None
    intervention_statuses: Sequence[str] | None = None

    def __post_init__(self):
        for name, values in vars(self).items():
            if isinstance(values, str):
                raise TypeError(
                    f"{name} takes a list of values, not the text {values!r}"
                )

    @property
    def filters_companies(self) -> bool:
        """Whether a company-level filter is set, which requires a join."""
        return bool(self.countries or self.intervention_statuses)

    def by_column(self) -> dict[str, Sequence[str] | None]:
        """Return the five filters that apply directly to enriched rows, keyed by column name."""
        answer_filters = {
            column: getattr(self, name) for name, column in ANSWER_FILTERS.items()
        }
        return answer_filters | {"country": self.countries}


def filter_isin(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Return the rows where `column` is in `values`, or all rows if `values` is None or empty."""
    return df.filter(col(column).isin(list(values))) if values else df


def select_view(
    flagged_df: DataFrame,
    selection: FilterSelection,
    companies: DataFrame | None = None,
    interventions: DataFrame | None = None,
) -> DataFrame:
    """Return the respondents that match every filter in `selection`.

    Countries are looked up in `companies`. The status filter keeps respondents whose company has
    any intervention in a selected status, and is skipped if there are no interventions at all.
    """
    view = flagged_df
    for name, column in ANSWER_FILTERS.items():
        view = filter_isin(view, column, getattr(selection, name))
    company_ids = _select_companies(selection, companies, interventions)
    if company_ids is None:
        return view
    return lookup(view, stage_if_large(company_ids), "company_id", "left_semi")


def _select_companies(
    selection: FilterSelection,
    companies: DataFrame | None,
    interventions: DataFrame | None,
) -> DataFrame | None:
    company_ids = None
    if selection.countries:
        if companies is None:
            raise ValueError("filtering by country needs the company catalogue")
        company_ids = filter_isin(companies, "country", selection.countries).select(
            "company_id"
        )
    statuses = selection.intervention_statuses
    if statuses and interventions is not None and not interventions.isEmpty():
        status_matches = (
            filter_isin(interventions, "status", statuses)
            .select("company_id")
            .distinct()
        )
        company_ids = (
            status_matches
            if company_ids is None
            else company_ids.join(status_matches, "company_id", "left_semi")
        )
    return company_ids


def filter_to_view_companies(df: DataFrame, view: DataFrame) -> DataFrame:
    """Semi-join `df` to the companies that have at least one respondent in `view`."""
    company_ids = stage_if_large(view.select("company_id").distinct())
    return lookup(df, company_ids, "company_id", "left_semi")


def build_filter_options(
    respondents: DataFrame, companies: DataFrame, interventions: DataFrame
) -> DataFrame:
    """Return the available values for each of the six filters, with labels and sort order."""
    company_ids = respondents.select("company_id").distinct()
    countries = (
        companies.join(company_ids, "company_id", "left_semi")
        .select("country")
        .distinct()
    )
    statuses = interventions.select("status").distinct()
    options = stage_if_large(
        value_counts(respondents, list(ANSWER_FILTERS.values()))
        .selectExpr("column_name AS filter_name", "column_value AS option_value")
        .union(countries.select(lit("country"), "country"))
        .union(statuses.select(lit("intervention_status"), "status"))
        .dropna()
    )
    value = col("option_value")
    label = when(
        col("filter_name") == "intervention_status",
        to_display_label(value, STATUS_LABELS),
    )
    return add_row_number(
        options, "option_order", ["option_value"], ["filter_name"]
    ).select(
        "filter_name",
        "option_value",
        label.otherwise(value).alias("option_label"),
        col("option_order").cast("int"),
    )

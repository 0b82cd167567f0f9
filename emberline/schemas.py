"""Schema definitions for the input and published tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ANSWERS = record(
    age=DOUBLE,
    gender=STRING,
    job_role=STRING,
    experience_years=DOUBLE,
    company_size=STRING,
    work_mode=STRING,
    work_hours_per_week=DOUBLE,
    overtime_hours=DOUBLE,
    meetings_per_day=DOUBLE,
    deadlines_missed=DOUBLE,
    job_satisfaction=DOUBLE,
    manager_support=DOUBLE,
    work_life_balance=DOUBLE,
    sleep_hours=DOUBLE,
    physical_activity_days=DOUBLE,
    screen_time_hours=DOUBLE,
    caffeine_intake=DOUBLE,
    social_support_score=DOUBLE,
    has_therapy=INT,
    stress_level=DOUBLE,
    anxiety_score=DOUBLE,
    depression_score=DOUBLE,
    burnout_score=DOUBLE,
    burnout_level=STRING,
    seeks_professional_help=INT,
)
NUMERIC_ANSWERS = tuple(field.name for field in ANSWERS if field.dataType == DOUBLE)

SURVEY = record(record(source_row=LONG), ANSWERS)
SURVEY_LINES = record(file_id=LONG, line_no=LONG, line_text=STRING)
RESPONDENTS = record(record(respondent_id=STRING, company_id=STRING), ANSWERS)
RESPONSE_FEED = record(
    record(
        submission_id=LONG,
        respondent_id=STRING,
        company_id=STRING,
        submitted_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    ANSWERS,
)
REJECTED_SUBMISSIONS = record(RESPONSE_FEED, rejection_reason=STRING)

COMPANIES = record(
    company_id=STRING,
    company_alias=STRING,
    company_size=STRING,
    supported_roles=STRING,
    primary_segment=STRING,
    remote_policy=STRING,
    country=STRING,
    city=STRING,
    region=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timezone=STRING,
)
COMPANY_FEED = record(
    page_id=LONG, source_url=STRING, fetched_at=TIMESTAMP, body=STRING
)
ORGANISATIONS = record(
    org_id=LONG, legal_name=STRING, company_size=STRING, country=STRING, city=STRING
)

INTERVENTIONS = record(
    intervention_id=STRING,
    company_id=STRING,
    intervention_type=STRING,
    start_month=STRING,
    end_month=STRING,
    target_role=STRING,
    target_work_mode=STRING,
    expected_impact=DOUBLE,
    monthly_cost=DOUBLE,
    status=STRING,
    coverage_percent=DOUBLE,
)
INTERVENTION_CHANGES = record(
    record(change_id=LONG, changed_at=TIMESTAMP, is_delete=BOOLEAN), INTERVENTIONS
)
MONTHLY_OPERATIONS = record(
    company_id=STRING,
    period_month=STRING,
    avg_meetings_per_week=DOUBLE,
    avg_overtime_hours=DOUBLE,
    deadline_pressure_index=DOUBLE,
    absenteeism_rate=DOUBLE,
    turnover_risk_rate=DOUBLE,
    pulse_engagement_score=DOUBLE,
)

SAVED_VIEWS = record(
    view_id=LONG,
    title=STRING,
    company_sizes=STRING_ARRAY,
    job_roles=STRING_ARRAY,
    work_modes=STRING_ARRAY,
    countries=STRING_ARRAY,
    burnout_levels=STRING_ARRAY,
    intervention_statuses=STRING_ARRAY,
)

# Sort order of the records for a key in each feed: by timestamp, with the id as a tiebreaker.
SUBMISSION_ORDER = ("submitted_at", "submission_id")
CHANGE_ORDER = ("changed_at", "change_id")
PAGE_ORDER = ("fetched_at", "page_id")

TABLES = {
    "survey": SURVEY,
    "survey_lines": SURVEY_LINES,
    "respondents": RESPONDENTS,
    "response_feed": RESPONSE_FEED,
    "companies": COMPANIES,
    "company_feed": COMPANY_FEED,
    "organisations": ORGANISATIONS,
    "interventions": INTERVENTIONS,
    "intervention_changes": INTERVENTION_CHANGES,
    "monthly_operations": MONTHLY_OPERATIONS,
    "saved_views": SAVED_VIEWS,
}

COMPANY_METRICS = record(
    company_id=STRING,
    company_alias=STRING,
    company_size=STRING,
    country=STRING,
    city=STRING,
    region=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    remote_policy=STRING,
    primary_segment=STRING,
    respondents=LONG,
    burnout_score_avg=DOUBLE,
    high_burnout_risk_rate=DOUBLE,
    work_hours_avg=DOUBLE,
    overtime_avg=DOUBLE,
    manager_support_avg=DOUBLE,
    work_life_balance_avg=DOUBLE,
    sleep_hours_avg=DOUBLE,
    interventions_total=LONG,
    active_interventions=LONG,
    planned_monthly_cost=DOUBLE,
    avg_intervention_coverage=DOUBLE,
    max_expected_impact=DOUBLE,
    avg_meetings_per_week=DOUBLE,
    avg_operational_overtime=DOUBLE,
    deadline_pressure_index=DOUBLE,
    absenteeism_rate=DOUBLE,
    turnover_risk_rate=DOUBLE,
    pulse_engagement_score=DOUBLE,
)

ENRICHED_RESPONDENTS = record(
    record(respondent_id=STRING),
    ANSWERS,
    record(high_burnout_risk=INT, experience_group=STRING),
    COMPANIES[:2],
    record(company_size_company=STRING),
    COMPANIES[3:],
    COMPANY_METRICS[COMPANY_METRICS.names.index("interventions_total") :],
    intervention_gap=INT,
)
COMPANY_INDEX = record(COMPANIES, company_key=STRING)

# Tables written by one job and read by downstream jobs.
PUBLISHED_TABLES = {
    "company_metrics": COMPANY_METRICS,
    "enriched_respondents": ENRICHED_RESPONDENTS,
    "company_index": COMPANY_INDEX,
}

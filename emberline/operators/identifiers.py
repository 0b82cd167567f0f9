"""Sequential pseudonymous ids for respondents and organisations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, concat_ws, lit, xxhash64

from emberline.functions.text import map_lookup, zero_pad
from emberline.operators.groups import LargeGroupOps, add_row_number
from emberline.operators.validation import is_null_or_not_in
from emberline.vocabulary import COMPANY_SIZES

_SIZE_CODES = {size: size.upper().replace("-", "") for size in COMPANY_SIZES}


def add_respondent_id(answers_df: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Prepend a sequential `respondent_id` from `RSP-000001`, ordered by the unique `row_key`.

    The result reads from a staged copy, so several outputs can share it.
    """
    numbered_df = LargeGroupOps().number(answers_df, "_number", row_key)
    return numbered_df.select(respondent_id("_number"), "*").drop("_number")


def respondent_id(row_number_col: str) -> Column:
    """Format the row number in `row_number_col` as a respondent id."""
    return concat(lit("RSP-"), zero_pad(col(row_number_col), 6)).alias("respondent_id")


def id_checksum() -> Column:
    """Return an order-independent checksum of `respondent_id`. Merge partials with `bit_xor`."""
    return bit_xor(xxhash64("respondent_id"))


def has_consecutive_ids(preaggregated_df: DataFrame) -> bool:
    """Check that a pre-aggregated table's `id_checksum` matches ids 1 to N, each occurring once.

    This verifies uniqueness without shuffling the ids.
    """
    respondent_count, actual_checksum = preaggregated_df.agg(
        F.sum("respondents"), bit_xor("id_checksum")
    ).first()
    expected_df = preaggregated_df.sparkSession.range(
        1, (respondent_count or 0) + 1
    ).select(respondent_id("id"))
    return expected_df.agg(id_checksum()).first()[0] == actual_checksum


def pseudonymise(organisations_df: DataFrame) -> DataFrame:
    """Assign an id and alias to each organisation of a valid size, numbered by `org_id` per size."""
    attribute_cols = ["company_size", "country", "city"]
    valid_df = organisations_df.filter(col("company_size").isin(*COMPANY_SIZES)).select(
        "org_id", *attribute_cols
    )
    code = concat_ws(
        "-", map_lookup(col("company_size"), _SIZE_CODES), zero_pad(col("number"), 3)
    )
    return add_row_number(valid_df, "number", ["org_id"], ["company_size"]).select(
        "org_id",
        concat(lit("ORG-"), code).alias("company_id"),
        concat(lit("Alias "), code).alias("company_alias"),
        *attribute_cols,
    )


def find_unpseudonymised(organisations_df: DataFrame) -> DataFrame:
    """Return the organisations that `pseudonymise` drops, with their null or invalid size."""
    invalid_df = organisations_df.filter(
        is_null_or_not_in("company_size", COMPANY_SIZES)
    )
    return invalid_df.select("org_id", "company_size")

"""Column expressions for case folding, delimited lists, map lookups and display formatting."""

from collections.abc import Mapping, Sequence
from functools import cache
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    bround,
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    lpad,
    map_from_arrays,
    replace,
    sort_array,
    split,
    substr,
    translate,
    try_element_at,
    when,
)

# Cased letters occur only in the first two Unicode planes.
_CASED_CODE_POINTS = range(2 * 2**16)


@cache
def _case_folding_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Return the single-character and multi-character case folding maps."""
    fold_map = {char: char.casefold() for char in map(chr, _CASED_CODE_POINTS)}
    single_char = {
        char: fold for char, fold in fold_map.items() if len(fold) == 1 and fold != char
    }
    return single_char, {char: fold for char, fold in fold_map.items() if len(fold) > 1}


def casefold(text: Column) -> Column:
    """Apply full Unicode case folding. Unlike `lower`, this also equates the sharp s with `SS`."""
    single_char, multi_char = _case_folding_maps()
    rules = split(lit(" ".join(char + fold for char, fold in multi_char.items())), " ")
    expanded = aggregate(
        rules,
        text,
        lambda acc, rule: replace(acc, rule.substr(1, 1), substr(rule, lit(2))),
    )
    partly_folded = when(text.rlike(f"[{''.join(multi_char)}]"), expanded).otherwise(
        text
    )
    return translate(partly_folded, "".join(single_char), "".join(single_char.values()))


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Check whether `text` equals `expected`, ignoring case. Whitespace is significant."""
    return casefold(text) == casefold(lit(expected))


def unpack_list(packed: Column | str) -> Column:
    """Split a pipe-delimited string into an array of distinct elements."""
    return array_distinct(split(packed, r"\|"))


def join_sorted_distinct(elements: Column) -> Column:
    """Deduplicate an array, sort it by code point and join it with pipes."""
    return array_join(sort_array(array_distinct(elements)), "|")


def map_lookup(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up `key` in a small `mapping`, returning null for unknown keys."""
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def to_display_label(value: Column, labels: Mapping[str, str]) -> Column:
    """Return the display label for `value`, falling back to the value itself."""
    return coalesce(map_lookup(value, labels), value)


def ordinal_position(value: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in `order`, or null for unknown values."""
    return map_lookup(
        value, {entry: position for position, entry in enumerate(order, 1)}
    )


def count_text(count: Column) -> Column:
    """Format a count with dots as thousands separators, e.g. `150.000`."""
    return translate(format_number(count, 0), ",", ".")


def percent_text(percent: Column) -> Column:
    """Format a percentage with one decimal, e.g. `27.0%`."""
    return format_string("%.1f%%", percent)


def thousands_text(amount: Column) -> Column:
    """Format a monetary amount in whole thousands, e.g. `$1234k`."""
    return format_string("$%.0fk", amount / 1000)


def _round_float_noise(value: Column) -> Column:
    """Round to nine decimals so that summation order cannot affect the sign or tie rounding."""
    return value.try_cast("decimal(38, 9)")


def _format_abs_one_decimal(value: Column) -> Column:
    return bround(F.abs(_round_float_noise(value)), 1).cast("string")


def signed_text(delta: Column) -> Column:
    """Format a signed delta with one decimal, rounding half to even: `+0.0`, `-0.4` or `-0.0`."""
    return concat(
        when(_round_float_noise(delta) < 0, "-").otherwise("+"),
        _format_abs_one_decimal(delta),
    )


def points_text(delta: Column) -> Column:
    """Format a signed delta in percentage points, e.g. `+2.5 pp`."""
    return concat(signed_text(delta), lit(" pp"))


def share_text(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal, rounding half to even: 1/16 is `6.2%`."""
    return concat(_format_abs_one_decimal(100 * share), lit("%"))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad an integer with zeros to `width` digits. Longer numbers are never truncated."""
    text = number.cast("string")
    return when(number < 10**width, lpad(text, width, "0")).otherwise(text)


def quoted_name(name: str) -> str:
    """Backtick-quote a column or table name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"

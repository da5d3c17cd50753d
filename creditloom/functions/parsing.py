"""Parse numbers, durations, dates and CSV fields from untrusted text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    try_add,
    try_multiply,
    when,
)

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_dirty_number(text: Column) -> Column:
    """Parse a decimal number, ignoring underscores and surrounding spaces. Return null for invalid input."""
    cleaned = replace(text, lit("_"))
    return regexp_extract(cleaned, rf"\A *+({DECIMAL_PATTERN}) *+\z", 1).try_cast(
        "double"
    )


def parse_duration_months(text: Column) -> Column:
    """Convert text like ``12 Years and 3 Months`` to months. A missing or overflowing component counts as 0."""

    def extract_months(unit: str, months_per_unit: int) -> Column:
        count = regexp_extract(text, rf"(?<![0-9])([0-9]++) {unit}", 1).try_cast("int")
        return coalesce(try_multiply(count, lit(months_per_unit)), lit(0))

    return when(
        text.isNotNull(),
        try_add(extract_months("Year", 12), extract_months("Month", 1)),
    )


def count_list_items(text: Column) -> Column:
    """Count the items in a comma-separated list, including duplicates and empty items. Return 0 for null."""
    return coalesce(regexp_count(text, lit(",")) + 1, lit(0))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for malformed text or an invalid calendar date."""
    return when(
        is_full_match(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text
    ).try_cast("date")


def split_csv_line(line: Column, n_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null unless it has exactly ``n_fields`` well-formed fields.

    ``from_csv`` repairs stray quotes and pads short lines, so it can't be used to detect malformed lines.
    """
    is_well_formed = is_full_match(line, ",".join([_CSV_FIELD] * n_fields))
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),")),
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a well-formed CSV field. Empty fields, quoted or not, become null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))

"""Line-by-line parsing and validation of raw broker CSV feeds against the applicant schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.functions.parsing import (
    parse_iso_date,
    split_csv_line,
    unquote_csv_field,
)

FEED_FIELDS = [
    "customer_id",
    "customer_name",
    "age",
    "ssn",
    "occupation",
    "snapshot_date",
]


def parse_feed(lines: DataFrame) -> DataFrame:
    """Drop header lines and add the six parsed fields and a ``status`` to each remaining line.

    The status is ``malformed`` if the line is not six well-formed CSV fields, ``bad_date`` if ``snapshot_date``
    is not a valid date, and ``ok`` otherwise. Values are not cleaned.
    """
    text = col("line_text")
    split = lines.filter(text != ",".join(FEED_FIELDS)).withColumn(
        "fields", split_csv_line(text, len(FEED_FIELDS))
    )
    field_exprs = {
        name: unquote_csv_field(col("fields")[index])
        for index, name in enumerate(FEED_FIELDS)
    }
    parsed = split.withColumns(field_exprs).withColumn(
        "snapshot_date", parse_iso_date(col("snapshot_date"))
    )
    status_sql = "CASE WHEN fields IS NULL THEN 'malformed' WHEN snapshot_date IS NULL THEN 'bad_date' ELSE 'ok' END"
    return parsed.selectExpr(*lines.columns, f"{status_sql} AS status", *FEED_FIELDS)

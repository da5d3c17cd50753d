"""Load the broker feed, writing valid lines to a table and quarantining the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from creditloom.operators.feed import FEED_FIELDS, parse_feed
from creditloom.schemas import DATE, RAW_SCHEMAS, TEXT, schema_of, types_of
from creditloom.sources.tables import PartitionedTable

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_STORED_FEED_SCHEMA = schema_of(
    **types_of(RAW_SCHEMAS["attribute_feed"]),
    status=TEXT,
    **(dict.fromkeys(FEED_FIELDS, TEXT) | {"snapshot_date": DATE}),
    table=TEXT,
)


class FeedStore:
    """The accepted and quarantine tables, stored as sibling partitions so that one pass over the feed writes both."""

    def __init__(self, spark: SparkSession, root: str):
        self._lines = PartitionedTable(spark, root, _STORED_FEED_SCHEMA, ("table",))

    def load(self, lines: DataFrame) -> None:
        """Parse the feed and overwrite both tables. Only quarantined lines retain their raw text."""
        is_rejected = col("status") != "ok"
        routed = (
            parse_feed(lines)
            .withColumn("table", when(is_rejected, QUARANTINE).otherwise(ACCEPTED))
            .withColumn("line_text", when(is_rejected, col("line_text")))
        )
        self._lines.replace(routed, [(ACCEPTED,), (QUARANTINE,)], clustered=True)

    def read(self, *tables: str) -> DataFrame:
        """Read the stored lines from the given tables."""
        return self._lines.read().filter(col("table").isin(*tables)).drop("table")

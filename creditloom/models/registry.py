"""The persistent champion registry: selection records, an append-only event log and the derived state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, desc
from pyspark.sql.types import TimestampType

from creditloom.models import selection
from creditloom.months import DateLike, as_date, is_on_dates
from creditloom.runtime.small import collect_small, literal_table
from creditloom.schemas import BOOLEAN, DATE, DOUBLE, LONG, RAW_SCHEMAS, TEXT, schema_of
from creditloom.sources.tables import PartitionedTable

_SELECTION_SCHEMA = schema_of(
    train_date=DATE,
    model_name=TEXT,
    auc_oot=DOUBLE,
    auc_test=DOUBLE,
    overfit_gap=DOUBLE,
    n_candidates=LONG,
    n_eligible=LONG,
    rule=TEXT,
    candidates=TEXT,
    selected_at=TimestampType(),
)
_EVENT_SCHEMA = schema_of(
    event_date=DATE,
    is_approval=BOOLEAN,
    train_date=DATE,
    winner=TEXT,
    recorded_at=TimestampType(),
)
_STATE_SCHEMA = schema_of(role=TEXT, model_name=TEXT)


class Registry:
    """Tracks the champion model. After the first deployment, every promotion requires manual approval."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.selections = PartitionedTable(
            spark, f"{root}/selections", _SELECTION_SCHEMA, ("train_date",)
        )
        self._events = PartitionedTable(
            spark, f"{root}/events", _EVENT_SCHEMA, partition_by=()
        )
        self._state = PartitionedTable(
            spark, f"{root}/state", _STATE_SCHEMA, partition_by=()
        )

    def select(
        self,
        models: DataFrame,
        train_date: DateLike,
        *,
        promote: bool = False,
        approved_on: DateLike | None = None,
    ) -> None:
        """Select and propose the best model for ``train_date``. Do nothing if that date has no models.

        ``promote`` records a manual approval of the selected model, dated ``approved_on`` (today by default).
        """
        train_date = as_date(train_date)
        candidates = models.filter(is_on_dates([train_date], "train_date"))
        if candidates.isEmpty():
            return
        approvals = (
            [(train_date, as_date(approved_on or date.today()))] if promote else []
        )
        self.replay(
            candidates,
            literal_table(self.spark, approvals, RAW_SCHEMAS["model_approvals"]),
        )

    def replay(self, models: DataFrame, approvals: DataFrame) -> None:
        """Run model selection for every train date in ``models`` and apply the approvals."""
        winners = self.record_selections(models)
        self._log(selection.registry_events(winners, approvals))

    def record_selections(self, models: DataFrame) -> DataFrame:
        """Store each train date's winner, selection rule, timestamp and candidates without changing the champion."""
        winners = selection.selections(models)
        self.selections.replace(winners.withColumn("selected_at", current_timestamp()))
        return winners

    def propose(self, challengers: DataFrame) -> None:
        """Submit challengers, identified by ``train_date`` and ``model_name``, for approval."""
        self._log(selection.selection_events(challengers))

    def history(self) -> DataFrame:
        return selection.promotion_history(self._events.read())

    def state(self) -> dict[str, str]:
        """Return the stored ``champion`` and the pending ``proposal``, if any."""
        return dict(collect_small(self._state.read(), "registry roles"))

    def _log(self, events: DataFrame) -> None:
        timestamped_events = events.withColumn("recorded_at", current_timestamp())
        timestamped_events.coalesce(1).write.mode("append").parquet(self._events.path)
        latest_event = self.history().orderBy(desc("step")).limit(1)
        roles = latest_event.selectExpr(
            "champion_after AS champion", "proposal_after AS proposal"
        )
        state_df = roles.unpivot([], roles.columns, *_STATE_SCHEMA.names).dropna()
        state_df.write.mode("overwrite").parquet(self._state.path)

"""Champion model selection and promotion history.

These tables hold one row per trained model or manual decision. They don't grow with the data volume, so
global sorts and unpartitioned windows are safe.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from creditloom.functions.governance import gini
from creditloom.runtime.small import literal_table
from creditloom.schemas import DATE, TEXT, schema_of

CHAMPION = "champion"

# A model is considered overfitted if its train AUC exceeds its test AUC by more than this.
MAX_OVERFIT_GAP = 0.10

_EVENT_COLUMNS = ["event_date", "is_approval", "train_date", "winner"]


def leaderboard(models: DataFrame, max_gap: float = MAX_OVERFIT_GAP) -> DataFrame:
    """Rank the models within each train date: eligible models first, then by out-of-time and test AUC.

    Metrics are compared at their published precision of four decimals, so smaller noise can't affect the ranking.
    """
    metrics_df = models.select(
        "model_name",
        "train_date",
        *[
            F.round(name, 4).alias(name)
            for name in ("auc_train", "auc_test", "auc_oot")
        ],
        F.round(gini(col("auc_oot")), 3).alias("gini_oot"),
        F.round(col("auc_train") - col("auc_test"), 4).alias("overfit_gap"),
        "hp_params",
    ).withColumn("eligible", (col("overfit_gap") <= max_gap).eqNullSafe(True))
    rank_window = Window.partitionBy("train_date").orderBy(
        desc("eligible"), desc("auc_oot"), desc("auc_test"), "model_name"
    )
    rank_no = row_number().over(rank_window).alias("rank_no")
    return metrics_df.select(
        *metrics_df.drop("hp_params").columns, rank_no, "hp_params"
    )


def selections(models: DataFrame, max_gap: float = MAX_OVERFIT_GAP) -> DataFrame:
    """Return each train date's winner with its metrics, the selection rule and all ``candidates`` in rank order."""
    ranked = leaderboard(models, max_gap)
    candidate = struct("rank_no", *ranked.drop("rank_no", "train_date").columns)
    rule = f"best out-of-time AUC, then test AUC; a train-test gap above {max_gap} bars a model unless all have one"
    return (
        ranked.groupBy("train_date")
        .agg(
            count("*").alias("n_candidates"),
            count_if("eligible").alias("n_eligible"),
            sort_array(collect_list(candidate)).alias("candidates"),
        )
        .selectExpr(
            "train_date",
            *[
                f"candidates[0].{name} AS {name}"
                for name in ("model_name", "auc_oot", "auc_test", "overfit_gap")
            ],
            "n_candidates",
            "n_eligible",
            f"'{rule}' AS rule",
            "to_json(candidates) AS candidates",
        )
    )


def selection_events(winners: DataFrame) -> DataFrame:
    """Create one selection event per winner, using its train date as the event date."""
    return winners.selectExpr(
        "train_date AS event_date",
        "false AS is_approval",
        "train_date",
        "model_name AS winner",
    )


def registry_events(winners: DataFrame, approvals: DataFrame) -> DataFrame:
    """Union the selection events with approvals that match a winner's train date and are dated on or after it."""
    approval_events = (
        approvals.join(winners, "train_date")
        .filter("approved_on >= train_date")
        .selectExpr(
            "approved_on AS event_date",
            "true AS is_approval",
            "train_date",
            "model_name AS winner",
        )
    )
    return selection_events(winners).unionByName(approval_events)


def promotion_history(events: DataFrame) -> DataFrame:
    """Replay the events to derive the champion and pending proposal after each one.

    The first winner is deployed automatically. Later winners are proposed, and promoted only on manual approval.
    Events are deduplicated. Remaining ties are broken by ``recorded_at``, if that column is present.
    """
    recorded_at = F.min("recorded_at") if "recorded_at" in events.columns else lit(0)
    event_window = Window.orderBy(
        "event_date", "is_approval", "train_date", "recorded_at", "winner"
    )
    action = (
        when(col("is_approval"), "promote")
        .when(col("step") == 1, "deploy")
        .otherwise("propose")
    )
    is_proposal = col("action") == "propose"
    return (
        events.groupBy(*_EVENT_COLUMNS)
        .agg(recorded_at.alias("recorded_at"))
        .withColumn("step", row_number().over(event_window))
        .withColumn("action", action)
        .select(
            "step",
            "event_date",
            "train_date",
            "action",
            "winner",
            last(when(~is_proposal, col("winner")), ignorenulls=True)
            .over(event_window)
            .alias("champion_after"),
            when(is_proposal, col("winner")).alias("proposal_after"),
        )
    )


def resolve_models(
    requests: Mapping[str, str],
    months: Sequence[date],
    models: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Resolve each model id to a ``model_name`` per month, and flag whether it was ``available`` by then.

    ``requests`` maps a model id to a model name or to ``champion``. The alias resolves as of each month, so
    backfilling an old month never uses a later model.
    """
    spark = models.sparkSession
    requests_df = literal_table(
        spark,
        [
            (model_id, month, requested)
            for model_id, requested in requests.items()
            for month in months
        ],
        schema_of(model_id=TEXT, snapshot_date=DATE, requested=TEXT),
    )
    changes = history.selectExpr(
        "event_date AS snapshot_date",
        f"'{CHAMPION}' AS requested",
        "step",
        "champion_after",
    )
    champion = max_by("champion_after", "step").over(
        Window.partitionBy("requested").orderBy("snapshot_date")
    )
    return (
        requests_df.unionByName(changes, allowMissingColumns=True)
        .withColumn(
            "model_name",
            when(col("requested") == CHAMPION, champion).otherwise(col("requested")),
        )
        .filter("model_id IS NOT NULL")
        .join(models.select("model_name", "train_date"), "model_name", "left")
        .selectExpr(
            "model_id",
            "snapshot_date",
            "model_name",
            "(train_date <= snapshot_date) IS TRUE AS available",
        )
    )

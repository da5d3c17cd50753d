"""Training set construction: joining labels to features, defining time windows, and assigning splits."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from creditloom.months import add_months, is_on_dates, month_starts
from creditloom.operators.labels import STANDARD_LABEL, with_application_date
from creditloom.operators.ordered import with_rank
from creditloom.operators.relational import quoted
from creditloom.operators.skew import skew_join
from creditloom.runtime.small import literal_table
from creditloom.schemas import DATE, PROFILE_FEATURES, TEXT, schema_of

LABEL_COLUMNS = ["loan_id", "customer_id", "label_snapshot_date", "label"]
PERIODS = ("train_test", "oot")
SPLITS = ("train", "test", "oot")


@dataclass(frozen=True)
class TrainingWindows:
    """Label date ranges for training: train/test months, then out-of-time (OOT) months up to the train date."""

    train_date: date
    train_test_months: int = 12
    oot_months: int = 2
    label_lag: int = STANDARD_LABEL.mob

    @property
    def train_test_start(self) -> date:
        return add_months(self.oot_start, -self.train_test_months)

    @property
    def train_test_end(self) -> date:
        return self.oot_start - timedelta(days=1)

    @property
    def oot_start(self) -> date:
        return add_months(self.train_date, -self.oot_months)

    @property
    def oot_end(self) -> date:
        return self.train_date - timedelta(days=1)

    @property
    def label_months(self) -> list[date]:
        months = month_starts(self.train_test_start, self.oot_end)
        return [month for month in months if month >= self.train_test_start]

    @property
    def application_months(self) -> list[date]:
        return [add_months(month, -self.label_lag) for month in self.label_months]


@dataclass(frozen=True)
class SplitRule:
    """Train/test split settings: the holdout fraction, the number of cross-validation folds, and the seed."""

    test_share: float = 0.2
    n_folds: int = 3
    seed: int = 88

    def n_test(self, n_rows: str) -> str:
        """Return a SQL expression for the number of test rows among ``n_rows``, rounded to the nearest integer."""
        return f"bigint(round({n_rows} * {self.test_share}BD))"


DEFAULT_SPLIT_RULE = SplitRule()


def training_set(
    labels: DataFrame, features: DataFrame, windows: TrainingWindows
) -> DataFrame:
    """Join each label in the training windows to the features of its application month, and add ``period``.

    Labels without features are kept, with ``has_features`` false. Both stores are pruned to the windows.
    """
    applications = (
        features.filter(is_on_dates(windows.application_months))
        .withColumnRenamed("snapshot_date", "application_date")
        .withColumn("has_features", lit(True))
    )
    dated_labels = with_application_date(
        labels.filter(is_on_dates(windows.label_months)), windows.label_lag
    )
    return skew_join(
        dated_labels, applications, ["customer_id", "application_date"], "left"
    ).selectExpr(
        *LABEL_COLUMNS,
        f"if(label_snapshot_date < DATE'{windows.oot_start}', 'train_test', 'oot') AS period",
        "application_date",
        "has_features IS NOT NULL AS has_features",
        *map(quoted, features.drop("customer_id", "snapshot_date").columns),
    )


def join_labels_by_customer(
    features: DataFrame, labels: DataFrame, first_test_month: date
) -> DataFrame:
    """Join features to labels on ``customer_id`` only, and assign ``split`` by application date."""
    joined = skew_join(features, labels.select("customer_id", "label"), ["customer_id"])
    return joined.withColumn(
        "split",
        when(col("snapshot_date") < first_test_month, "train").otherwise("test"),
    )


def assign_splits(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    """Add ``split``, ``fold`` (train rows only) and ``row_no`` (unique within a period) to a training set.

    Train/test rows of each class are ranked by a seeded hash and split at exact quotas, so the result is
    stratified and independent of input order and partitioning. Each split is a contiguous rank range, which
    keeps duplicate label records together instead of leaking them across splits.
    """
    hashed = df.selectExpr(
        "*",
        "label + if(period = 'oot', 2, 0) AS stratum",
        f"xxhash64({rule.seed}, loan_id, customer_id, label_snapshot_date) AS draw",
    )
    tiebreak_cols = [
        name for name in LABEL_COLUMNS + PROFILE_FEATURES if name in df.columns
    ]
    ranked = with_rank(hashed, "stratum", ["draw", *tiebreak_cols])
    return ranked.withColumn("n_test", expr(rule.n_test("group_size"))).selectExpr(
        *map(quoted, df.columns),
        "CASE WHEN period = 'oot' THEN 'oot' WHEN rank < n_test THEN 'test' ELSE 'train' END AS split",
        f"if(split = 'train', int((rank - n_test) * {rule.n_folds} DIV (group_size - n_test)), NULL) AS fold",
        "2 * rank + label AS row_no",
    )


def split_stats(
    df: DataFrame, windows: TrainingWindows, rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Return each split's date range, size and default rate. Sizes come from the quotas, so no ranking is needed."""
    strata = (
        df.groupBy("period", "label")
        .count()
        .withColumn("n_test", expr(rule.n_test("count")))
    )
    split_sizes_sql = "if(period = 'oot', map('oot', count), map('train', count - n_test, 'test', n_test))"
    sizes = (
        strata.selectExpr("label", f"explode({split_sizes_sql}) AS (split, size)")
        .groupBy("split")
        .agg(F.sum("size").alias("n_rows"), expr("sum(size * label) AS n_defaults"))
    )
    train_test_range = (windows.train_test_start, windows.train_test_end)
    splits = literal_table(
        df.sparkSession,
        [
            ("train", *train_test_range),
            ("test", *train_test_range),
            ("oot", windows.oot_start, windows.oot_end),
        ],
        schema_of(split=TEXT, window_start=DATE, window_end=DATE),
    )
    label_rate = F.round(try_divide("n_defaults", "n_rows"), 2)
    return (
        splits.join(sizes, "split", "left")
        .fillna(0)
        .withColumn("label_rate", label_rate)
    )

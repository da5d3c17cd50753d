"""Date constants for the loan book and accessors for its tables at each layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import selection
from creditloom.models.bank import ModelTables
from creditloom.months import is_on_dates, month_starts
from creditloom.operators.cleaning import CLEANERS
from creditloom.operators.features import build_applicant_profiles, feature_store
from creditloom.operators.labels import filter_label_rows, label_store
from creditloom.operators.performance import filter_valid_scores
from creditloom.operators.training_sets import TrainingWindows, training_set
from creditloom.plans.corrections import GoldMonths, rebuild_gold
from creditloom.plans.datamart import DataMart
from creditloom.plans.serving import Roster
from creditloom.runtime.small import collect_small
from creditloom.runtime.workspace import new_workspace
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER, SOURCES
from creditloom.sources.extracts import Extracts
from creditloom.sources.formats import PARQUET

FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)
MONTHS = month_starts(FIRST_MONTH, LAST_MONTH)

# The first month with fourteen prior months of matured labels.
TRAIN_DATE = date(2024, 9, 1)
WINDOWS = TrainingWindows(TRAIN_DATE)

# Loans originated before this month are fully seasoned. Applications before it are the drift baseline for later ones.
SECOND_YEAR = date(2024, 1, 1)


class LoanBook:
    """Views over a directory of Parquet tables. Methods do not write data unless documented otherwise."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.extracts = Extracts(spark, str(data_dir), PARQUET)

    def raw(self, table: str) -> DataFrame:
        return self.extracts.read(table)

    def sources(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in SOURCES}

    def monthly(self, source: str, months: Sequence[date] = MONTHS) -> DataFrame:
        """Return the source's raw rows for the given monthly snapshot dates."""
        return self.raw(source).filter(is_on_dates(months))

    def silver(self, source: str, months: Sequence[date] = MONTHS) -> DataFrame:
        return CLEANERS[source](self.monthly(source, months))

    def labels(self) -> DataFrame:
        return label_store(self._labelled_loans())

    def profiles(self) -> DataFrame:
        """Return feature store rows without the behaviour features, avoiding a clickstream scan."""
        return build_applicant_profiles(
            self.silver(ATTRIBUTES), self.silver(FINANCIALS)
        )

    def features(self, months: Sequence[date] = MONTHS) -> DataFrame:
        attributes, financials = (
            self.silver(name, months) for name in (ATTRIBUTES, FINANCIALS)
        )
        history_months = [
            month for month in MONTHS if month <= max(months, default=date.min)
        ]
        return feature_store(
            attributes, financials, self.silver(CLICKSTREAM, history_months)
        )

    def training_rows(self) -> DataFrame:
        return training_set(
            self.labels(), self.features(WINDOWS.application_months), WINDOWS
        )

    def scores(self) -> DataFrame:
        return filter_valid_scores(self.raw("score_log"))

    def bank(self) -> ModelTables:
        return ModelTables(
            self.raw("model_bank"), self.raw("model_columns"), self.raw("model_trees")
        )

    def promotions(self) -> DataFrame:
        selected_models = selection.selections(self.raw("model_bank"))
        return selection.promotion_history(
            selection.registry_events(selected_models, self.raw("model_approvals"))
        )

    def all_model_ids(self) -> dict[str, str]:
        """Return model requests for the champion and every stored model, using each name as its model id."""
        names = [
            row.model_name for row in collect_small(self.raw("model_bank"), "models")
        ]
        return {name: name for name in [selection.CHAMPION, *names]}

    def champion_roster(self) -> Roster:
        return Roster.resolve(
            self.bank(),
            self.promotions(),
            {selection.CHAMPION: selection.CHAMPION},
            MONTHS,
        )

    def full_roster(self) -> Roster:
        return Roster.resolve(
            self.bank(), self.promotions(), self.all_model_ids(), MONTHS
        )

    def new_mart(self) -> DataMart:
        return DataMart(self.spark, new_workspace(self.spark, "mart"))

    def mart_with_gold(self, windows: TrainingWindows | None = None) -> DataMart:
        """Create a mart and write labels and features for the months required by ``windows`` (default: all months)."""
        mart = self.new_mart()
        months = (
            GoldMonths(windows.label_months, windows.application_months)
            if windows
            else GoldMonths(MONTHS, MONTHS)
        )
        feature_sources = {
            name: self.silver(name) for name in (ATTRIBUTES, FINANCIALS, CLICKSTREAM)
        }
        rebuild_gold(mart, months, feature_sources | {LEDGER: self._labelled_loans()})
        return mart

    def as_csv(self, tables: Sequence[str] = SOURCES) -> Extracts:
        """Export the tables as CSV files with headers, matching the format that source systems deliver."""
        return self.extracts.export(tables, new_workspace(self.spark, "extracts"))

    def _labelled_loans(self) -> DataFrame:
        return CLEANERS[LEDGER](filter_label_rows(self.monthly(LEDGER)))

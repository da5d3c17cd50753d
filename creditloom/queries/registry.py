"""Model registry queries for champion selection, promotion and alias resolution."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import selection
from creditloom.models.registry import Registry
from creditloom.queries.book import MONTHS, LoanBook
from creditloom.runtime.workspace import new_workspace


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate models for each training date with their metrics, overfit gap and rank."""
    return selection.leaderboard(LoanBook(spark, data_dir).raw("model_bank"))


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for each training date and return the stored selection records."""
    registry = Registry(spark, new_workspace(spark, "registry"))
    registry.record_selections(LoanBook(spark, data_dir).raw("model_bank"))
    return registry.selections.read().drop("rule", "candidates", "selected_at")


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay selections and approvals, and return the registry's champion and pending proposal after each event."""
    book = LoanBook(spark, data_dir)
    registry = Registry(spark, new_workspace(spark, "registry"))
    registry.replay(book.raw("model_bank"), book.raw("model_approvals"))
    return registry.history()


def resolve_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ``champion`` alias and each model name to a stored model for each month."""
    book = LoanBook(spark, data_dir)
    return selection.resolve_models(
        book.all_model_ids(), MONTHS, book.raw("model_bank"), book.promotions()
    )

"""Track the completed steps of a long-running job so that it can resume after an interruption."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from creditloom.runtime import filesystem


@dataclass(frozen=True)
class ProgressTracker:
    """Tracks each completed step with a marker file. If ``folder`` is unset, tracking is off and every step runs."""

    spark: SparkSession
    folder: str | None

    def finished(self) -> set[str]:
        return (
            set(filesystem.list_names(self.spark, self.folder))
            if self.folder
            else set()
        )

    def finish(self, step: str) -> None:
        if self.folder:
            filesystem.write_file(self.spark, f"{self.folder}/{step}")

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless the step is already marked complete.

        ``action`` must be idempotent: it runs again if the job is interrupted before the marker is written.
        """
        if step not in self.finished():
            action()
            self.finish(step)

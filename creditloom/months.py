"""Date utilities for monthly snapshots. Every snapshot table is keyed by the first day of a month."""

import re
from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

DateLike = date | str


def as_date(day: DateLike) -> date:
    """Convert a date or yyyy-MM-dd string to a date. Raise ``ValueError`` for any other format."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
        raise ValueError(f"expected a date written yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


def as_month_start(day: DateLike) -> date:
    """Parse ``day`` with :func:`as_date` and validate that it is the first day of a month."""
    parsed = as_date(day)
    if parsed.day != 1:
        raise ValueError(f"a snapshot date is the first day of a month, got {parsed}")
    return parsed


def add_months(day: date, months: int) -> date:
    """Add calendar months, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year, month_index + 1, min(day.day, monthrange(year, month_index + 1)[1])
    )


def month_starts(start: DateLike, end: DateLike | None = None) -> list[date]:
    """Return the first day of each month from the month of ``start`` through ``end``. A reversed range is empty.

    If ``end`` is omitted, return only ``start``, which must be the first day of a month.
    """
    if end is None:
        return [as_month_start(start)]
    start_date = as_date(start)
    end_date = as_date(end)
    if start_date > end_date:
        return []
    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [add_months(start_date.replace(day=1), offset) for offset in range(n_months)]


def is_on_dates(dates: Iterable[date], column: str = "snapshot_date") -> Column:
    """Build a predicate matching any of ``dates`` exactly. Supports partition and Parquet row group pruning."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({date_literals})") if date_literals else lit(False)

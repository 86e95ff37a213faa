"""Date arithmetic for lookback windows."""

from collections.abc import Iterable
from datetime import date, timedelta


def shift_date(day: date, days: int) -> date:
    """Return `day` offset by `days`, which may be negative."""
    return day + timedelta(days=days)


def days_before(day: date, n_days: int) -> list[date]:
    """Return the `n_days` dates preceding `day`, oldest first, truncated at `date.min`."""
    if n_days < 1:
        raise ValueError(f"a window needs at least one day, not {n_days}")
    return [
        shift_date(day, -offset)
        for offset in range(min(n_days, (day - date.min).days), 0, -1)
    ]


def window_days(target_days: Iterable[date], lookback: int) -> list[date]:
    """Return the sorted, distinct dates in the lookback windows of the target days."""
    return sorted(
        {day for target_day in target_days for day in days_before(target_day, lookback)}
    )


def example_days(label_days: list[date], lookback: int) -> list[date]:
    """Return the dates needed to build labelled examples: the label days and their lookback windows."""
    return sorted({*label_days, *window_days(label_days, lookback)})

"""Date helpers for selecting the days and weeks that a run covers.

Weeks run Monday to Sunday and are labelled by the Monday that follows them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column

from crosswake.domain import LOCAL_OFFSET
from crosswake.functions.clock import DAY, WEEK, timestamp_literal


@dataclass(frozen=True)
class Days:
    """A selection of days or week labels. Both bounds are inclusive and optional."""

    first: date | None = None
    last: date | None = None
    only: frozenset[date] | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def one(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def through(cls, end_date: date) -> Days:
        return cls(last=end_date)

    @classmethod
    def among(cls, days: Iterable[date]) -> Days:
        days = frozenset(days)
        return cls(min(days, default=None), max(days, default=None), days)

    @property
    def is_single(self) -> bool:
        return self.first is not None and self.first == self.last

    def __contains__(self, day: date) -> bool:
        in_range = (self.first or day) <= day <= (self.last or day)
        return in_range and (self.only is None or day in self.only)

    def has_date(self, day: Column) -> Column:
        """Build a date predicate, which enables partition pruning on a partition column."""
        predicate = day.isNotNull()
        if self.first:
            predicate &= day >= self.first
        if self.last:
            predicate &= day <= self.last
        if self.only is not None:
            predicate &= day.isin(sorted(self.only))
        return predicate

    def has_time(self, timestamp: Column) -> Column:
        """Build a timestamp predicate, using a half-open range to allow predicate pushdown."""
        predicate = timestamp.isNotNull()
        if self.first:
            predicate &= timestamp >= timestamp_literal(self.first)
        if self.last:
            predicate &= timestamp < timestamp_literal(self.last + DAY)
        if self.only is not None:
            predicate &= timestamp.cast("date").isin(sorted(self.only))
        return predicate


ALL_DAYS = Days()


def to_local_time(timestamp: datetime) -> datetime:
    """Convert a timestamp to naive local time. Naive input is treated as UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp + LOCAL_OFFSET


def local_now() -> datetime:
    return to_local_time(datetime.now(UTC))


def day_of_interval(interval_start: datetime) -> date:
    """Return the local date to load for a daily scheduler interval."""
    return to_local_time(interval_start).date()


def label_of_interval(interval_start: datetime) -> date:
    """Return the week label to roll up or publish for a weekly scheduler interval."""
    return day_of_interval(interval_start) + WEEK


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


def label_of_day(day: date) -> date:
    """Return the label of the week containing `day`."""
    return monday_of(day) + WEEK


def days_of_label(label: date) -> Days:
    """Return the days a label covers. A mid-week label also includes its own week's earlier days."""
    return Days(monday_of(label) - WEEK, label - DAY)


def days_of_weeks(labels: Days) -> Days:
    """Return the seven days preceding each label."""
    if labels.only is not None:
        return Days.among(
            label - DAY * offset for label in labels.only for offset in range(1, 8)
        )
    return Days(labels.first and labels.first - WEEK, labels.last and labels.last - DAY)


def complete_labels(start_date: date | None, end_date: date) -> Days:
    """Return the labels of the weeks fully contained in an inclusive date range."""
    last_label = monday_of(end_date + DAY)
    if start_date is None:
        return Days.through(last_label)
    first_label = label_of_day(start_date - DAY) + WEEK
    return (
        Days(first_label, last_label) if first_label <= last_label else Days.among(())
    )

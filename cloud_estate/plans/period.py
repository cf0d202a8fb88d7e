"""Reporting period for the predefined queries. Operators and jobs take timestamps as arguments."""

from datetime import UTC, datetime, timedelta

PERIOD_START = datetime(2025, 3, 3, tzinfo=UTC)


def end_of_week(week_number: int) -> datetime:
    """Return the timestamp `week_number` full weeks after the start of the reporting period."""
    return PERIOD_START + timedelta(weeks=week_number)

"""Argument validation that fails fast, before any Spark job starts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    actual_columns = df.columns
    missing = [column for column in columns if column not in actual_columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; found {actual_columns}")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(f"Unknown {name} {value!r}; choose from {', '.join(choices)}")


def require_choices(
    name: str, values: Collection[str], choices: Collection[str]
) -> None:
    """Raise ``ValueError`` unless ``values`` is a non-empty subset of ``choices`` with no duplicates."""
    if not values or len(set(values)) < len(values):
        raise ValueError(
            f"Name at least one {name}, and none twice; got {list(values)}"
        )
    for value in values:
        require_choice(name, value, choices)


def require_in_range(
    name: str, value: float, min_value: float, max_value: float = float("inf")
) -> None:
    """Raise ``ValueError`` unless ``min_value <= value <= max_value``."""
    if not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must lie between {min_value} and {max_value}, got {value}"
        )


def parse_date_range(
    start: date | str | None, end: date | str | None
) -> tuple[date | None, date | None]:
    """Parse optional range bounds as dates, raising ``ValueError`` if ``start`` is after ``end``."""
    start, end = (
        date.fromisoformat(bound) if isinstance(bound, str) else bound
        for bound in (start, end)
    )
    if start and end and start > end:
        raise ValueError(f"Start date {start} is after end date {end}")
    return start, end

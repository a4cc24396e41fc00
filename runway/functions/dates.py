"""Calendar expressions.

Exports deliver dates as text. A value is a date only when it is spelled ``yyyy-MM-dd`` and names
a real calendar day; anything else (``2023-02-30``, ``31/12/2023``, ``20230704``, ``N/A``, an
empty string) becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# English three-letter weekday names, Monday first (the gold date dimension's spelling).
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Text to DATE; NULL unless the text is a valid ``yyyy-MM-dd`` calendar date."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def weekday_index(c: str | Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_col(c))


def is_weekend(c: str | Column) -> Column:
    return F.weekday(_col(c)) >= 5


def weekday_abbreviation(c: str | Column) -> Column:
    """'Mon' ... 'Sun', independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_ABBREVIATIONS])
    return F.element_at(names, F.weekday(_col(c)) + 1)


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week number (2023-01-01 falls in week 52 of 2022)."""
    return F.weekofyear(_col(c))


DATE_PARTS = {
    "day": F.dayofmonth,
    "month": F.month,
    "year": F.year,
    "quarter": F.quarter,
    "weekday": weekday_index,
    "is_weekend": is_weekend,
}


def date_parts(c: str | Column, parts: list[str]) -> list[Column]:
    """Named calendar parts of a date column; an unknown part name raises ``ValueError``."""
    unknown = [p for p in parts if p not in DATE_PARTS]
    if unknown:
        raise ValueError(f"unknown date part(s) {unknown}; choose from {sorted(DATE_PARTS)}")
    return [DATE_PARTS[p](_col(c)).alias(p) for p in parts]

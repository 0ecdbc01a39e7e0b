"""Date rules: compact source dates, event date text, stay length and admission period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitlake.functions.text import as_col, clean_text

# Event dates are written as text in this layout.
EVENT_DATE_FORMAT = "yyyy-MM-dd 00:00:00"


def parse_compact_date(c: Column | str) -> Column:
    """A DATE from cleaned `yyyyMMdd` text: exactly 8 digits, a real calendar date, year above 0."""
    text = clean_text(c)
    return F.when(
        text.rlike(r"^[0-9]{8}$") & (F.substring(text, 1, 4) != "0000"),
        F.try_to_date(text, "yyyyMMdd"),
    )


def format_event_date(c: Column | str) -> Column:
    """A compact source date rewritten as `yyyy-MM-dd 00:00:00`; invalid dates give null."""
    return F.date_format(parse_compact_date(c), EVENT_DATE_FORMAT)


def length_of_stay(admitted: Column | str, discharged: Column | str) -> Column:
    """Whole days from admission to discharge, at least 0, and 0 when either date is invalid."""
    days = F.datediff(parse_compact_date(discharged), parse_compact_date(admitted))
    return F.coalesce(F.greatest(days, F.lit(0)), F.lit(0))


def event_date(c: Column | str) -> Column:
    """The DATE written in the first 10 characters of an event date (`yyyy-MM-dd`), or null."""
    return F.try_to_date(F.substring(as_col(c), 1, 10), "yyyy-MM-dd")


def admission_period(c: Column | str) -> tuple[Column, Column]:
    """Year and month of an event's admission date, the grain of the monthly rollup."""
    d = event_date(c)
    return F.year(d).alias("ano"), F.month(d).alias("mes")


"""Contiguous date dimensions and date attributes for reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dayofmonth,
    explode,
    get,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    struct,
    to_date,
    trunc,
    weekday,
    when,
    year,
)

from tenantlens.functions.text import ColumnOrName, as_column
from tenantlens.functions.times import day_name

_LABEL_FORMATS = {
    "year": "yyyy",
    "quarter": "yyyy-'Q'Q",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
}

# Date hierarchy levels, from coarsest to finest.
LEVELS = ("all", *_LABEL_FORMATS)


def date_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return a date's year, quarter, month and day attributes, including names and labels."""
    return {
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "day": dayofmonth(date),
        "day_of_week": weekday(date) + 1,
        "day_name": day_name(date),
        "is_weekend": is_weekend(date),
        "year_month": date_format(date, _LABEL_FORMATS["month"]),
        "year_quarter": date_format(date, _LABEL_FORMATS["quarter"]),
    }


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def enclosing_periods(date: ColumnOrName) -> Column:
    """Return the ``depth`` and ``start`` of the period containing the date at each level."""
    starts = [lit(None), *(trunc(date, unit) for unit in LEVELS[1:-1]), as_column(date)]
    periods = (struct(lit(depth), start) for depth, start in enumerate(starts))
    return array(
        *(period.cast("struct<depth: int, start: date>") for period in periods)
    )


def first_differing_depth(date: ColumnOrName, previous_date: Column) -> Column:
    """Return the first depth at which two distinct dates differ; 0 if ``previous_date`` is null."""
    cases = when(previous_date.isNull(), 0)
    for depth, unit in enumerate(LEVELS[1:-1], start=1):
        cases = cases.when(trunc(date, unit) != trunc(previous_date, unit), depth)
    return cases.otherwise(len(LEVELS) - 1)


def period_labels(depth_col: str, start_col: str) -> list[Column]:
    """Return the ``level``, ``period`` and ``parent_period`` of an ``enclosing_periods`` entry."""
    labels = array(
        lit("all"), *(date_format(start_col, fmt) for fmt in _LABEL_FORMATS.values())
    )
    return [
        get(lit(list(LEVELS)), depth_col).alias("level"),
        get(labels, depth_col).alias("period"),
        get(labels, col(depth_col) - 1).alias("parent_period"),
    ]


def build_date_dimension(
    df: DataFrame, time_col: str, whole_years: bool = False
) -> DataFrame:
    """Return one row per ``calendar_date`` from the earliest to the latest ``time_col`` in ``df``.

    With ``whole_years``, the range is padded to start on 1 January and end on 31 December, and
    ``in_data_range`` is false for the padding dates.
    """
    date_range = df.agg(
        to_date(F.min(time_col)).alias("first"), to_date(F.max(time_col)).alias("last")
    )
    start, end = col("first"), col("last")
    if whole_years:
        start = trunc(start, "year")
        end = make_date(year(end), lit(12), lit(31))
    return (
        date_range.withColumn("calendar_date", explode(sequence(start, end)))
        .withColumns(date_attributes("calendar_date"))
        .withColumn(
            "in_data_range", col("calendar_date").between(col("first"), col("last"))
        )
        .drop("first", "last")
    )

"""Named measures that can be evaluated for any grouping.

Most measures are Spark SQL aggregate expressions, evaluated together in one aggregation per
request. The classes here cover measures that need a second step.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tenantlens.functions.text import null_to_empty
from tenantlens.operators.joins import attach
from tenantlens.operators.percentiles import exact_percentiles
from tenantlens.operators.timeline import Timeline


@dataclass(frozen=True)
class Percentile:
    """The exact, linearly interpolated percentile of a column's non-null values."""

    column: str
    fraction: float


@dataclass(frozen=True)
class MostFrequent:
    """The weighted mode of a string column. Nulls count as empty; the largest value wins ties."""

    column: str
    weight: str = "count(*)"

    def evaluate(self, rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
        """Return one row per group, with its mode in the column ``name``."""
        grouped = rows.groupBy(*by, null_to_empty(self.column).alias("_member"))
        weights = grouped.agg(expr(self.weight).alias("_weight"))
        mode = F.max(struct("_weight", "_member"))
        return weights.groupBy(*by).agg(mode["_member"].alias(name))


@dataclass(frozen=True)
class NestedAggregate:
    """A two-level aggregate.

    ``inner`` is computed for each value of the column ``per``. ``outer`` aggregates the results,
    referencing them as ``{0}``.
    """

    per: str
    outer: str
    inner: str = "count(*)"


@dataclass(frozen=True)
class OverTime:
    """An aggregate compared across periods using a ``Timeline`` method.

    Unless ``looks_back`` is false, it requires data from periods before the requested range.
    """

    aggregate: str
    period: str
    compare: Callable[[Timeline, str], Column]
    monthly: bool = False
    looks_back: bool = True

    def evaluate(self, rows: DataFrame, by: Sequence[str], name: str) -> DataFrame:
        """Return one row per group. The non-period columns of ``by`` identify each time series.

        Groups with a null period evaluate to null.
        """
        if self.period not in by:
            raise ValueError(f"The measure {name} needs a grouping by {self.period}.")
        timeline = Timeline(
            self.period, [key for key in by if key != self.period], self.monthly
        )
        series = rows.groupBy(*by).agg(expr(self.aggregate).alias("_figure"))
        has_period = col(self.period).isNotNull()
        series = series.withColumn("_figure", when(has_period, col("_figure")))
        return series.select(
            *by, when(has_period, self.compare(timeline, "_figure")).alias(name)
        )


Measure = str | Percentile | MostFrequent | NestedAggregate | OverTime


class Measures(dict[str, Measure]):
    """A table's measures, keyed by name."""

    def pick(self, *names: str, **aliases: str) -> dict[str, Measure]:
        """Select measures by name, optionally aliasing them with ``new_name="name"``."""
        selected = {name: name for name in names} | aliases
        if unknown := sorted(set(selected.values()) - set(self)):
            raise ValueError(f"Unknown measures {unknown}; choose from {sorted(self)}.")
        return {alias: self[name] for alias, name in selected.items()}


def summarize(
    rows: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Evaluate the measures for each ``by`` group. An empty ``by`` returns exactly one row."""
    aggregates = []
    percentiles = defaultdict(dict)
    nested = defaultdict(dict)
    results = []
    for name, measure in measures.items():
        if isinstance(measure, str):
            aggregates.append(expr(measure).alias(name))
        elif isinstance(measure, Percentile):
            percentiles[measure.column][name] = measure.fraction
        elif isinstance(measure, NestedAggregate):
            nested[measure.per][name] = measure
        else:
            results.append(measure.evaluate(rows, by, name))
    results += [
        exact_percentiles(rows, by, column, fractions)
        for column, fractions in percentiles.items()
    ]
    results += [
        _evaluate_nested(rows, by, inner_key, specs)
        for inner_key, specs in nested.items()
    ]
    if aggregates:
        results.insert(0, rows.groupBy(*by).agg(*aggregates))
    if not results:
        raise ValueError("Name at least one measure.")
    return reduce(partial(attach, keys=by), results).select(*by, *measures)


def _evaluate_nested(
    rows: DataFrame,
    by: Sequence[str],
    inner_key: str,
    measures: Mapping[str, NestedAggregate],
) -> DataFrame:
    inner = (
        expr(measure.inner).alias(f"_{name}") for name, measure in measures.items()
    )
    outer = (
        expr(m.outer.format(f"_{name}")).alias(name) for name, m in measures.items()
    )
    return (
        rows.groupBy(*dict.fromkeys([*by, inner_key]))
        .agg(*inner)
        .groupBy(*by)
        .agg(*outer)
    )


def summarize_with_total(
    rows: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Measure],
    within: Sequence[str] = (),
) -> DataFrame:
    """Run ``summarize`` and add a subtotal per ``within`` group, or a grand total if it is empty.

    Total rows have ``is_total`` set and empty strings in the ``by`` columns. They are computed from
    the fact rows because distinct counts and rates are not additive.
    """
    groups = summarize(rows, [*within, *by], measures).withColumn(
        "is_total", lit(False)
    )
    totals = summarize(rows, within, measures).withColumns(
        {"is_total": lit(True), **dict.fromkeys(by, lit(""))}
    )
    return groups.unionByName(totals).select(*within, "is_total", *by, *measures)


def with_share(breakdown: DataFrame, measure_col: str, name: str) -> DataFrame:
    """Add each row's share of the ``measure_col`` total. For low-cardinality breakdowns only."""
    return breakdown.withColumn(
        name, col(measure_col) / F.sum(measure_col).over(Window.partitionBy())
    )

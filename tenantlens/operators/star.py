"""Report queries over a star schema: a fact table and its dimensions."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tenantlens.operators.joins import attach, lookup
from tenantlens.operators.measures import Measures, MostFrequent, OverTime, summarize

# Maps a column to its allowed values (a collection or single-column DataFrame) or to a predicate.
Filters = Mapping[str, Collection[object] | DataFrame | Column]


@dataclass(frozen=True)
class OwnCondition:
    """A measure whose ``aggregate`` is conditional on ``columns``, divided by ``total`` if set."""

    columns: Collection[str]
    aggregate: str
    total: "str | OwnCondition | None" = None

    @property
    def terms(self) -> list["OwnCondition"]:
        """The numerator, followed by the denominator if there is one."""
        total = (
            OwnCondition((), self.total) if isinstance(self.total, str) else self.total
        )
        return [self, total] if total else [self]

    @property
    def sql(self) -> str:
        """The measure as a plain SQL aggregate, whose condition applies on top of all filters."""
        return _ratio_sql([term.aggregate for term in self.terms])


@dataclass(frozen=True)
class StarModel:
    """A fact table, its measures, and its dimensions indexed by join key.

    Each dimension has one row per key. Unmatched facts are kept, with null attributes.
    ``date_ranges`` lists the fact columns that identify a time period, such as a date or month.
    ``day_kinds`` lists those that identify a recurring day type, such as the weekend.

    ``aggregates`` are pre-aggregated models of the same facts, coarsest grain first. Each defines
    only the measures it can compute exactly.
    """

    facts: DataFrame
    measures: Measures
    dimensions: Mapping[str, DataFrame] = field(default_factory=dict)
    date_ranges: Collection[str] = ()
    day_kinds: Collection[str] = ()
    own_conditions: Mapping[str, OwnCondition] = field(default_factory=dict)
    aggregates: Mapping[str, "StarModel"] = field(default_factory=dict)

    @property
    def columns(self) -> set[str]:
        """The columns available for grouping and filtering."""
        joinable = (
            dim for key, dim in self.dimensions.items() if key in self.facts.columns
        )
        return set(self.facts.columns).union(
            *(dimension.columns for dimension in joinable)
        )

    def aggregate_for(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Filters | None = None,
        row_rules: Sequence[Filters] | None = None,
    ) -> str | None:
        """Return the name of the coarsest aggregate that can answer the query, or None."""
        required_cols = self._mentioned(measures, by, where or {}, row_rules)
        for name, aggregate in self.aggregates.items():
            if (
                set(measures) <= set(aggregate.measures)
                and required_cols <= aggregate.columns
            ):
                return name
        return None

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Filters | None = None,
        row_rules: Sequence[Filters] | None = None,
        as_slicers: bool = False,
        pool_blanks: bool = False,
    ) -> DataFrame:
        """Compute the named measures, grouped by the columns in ``by``.

        Facts must match every filter in ``where``. If ``row_rules`` is given (one row-level
        security rule per role of the caller), they must also match at least one rule, so an empty
        list excludes all facts. Only referenced dimensions are joined, and the fact table is not
        read if an aggregate can answer the query. With ``pool_blanks``, nulls are grouped with
        empty strings.

        Lookback measures ignore the date range in ``where``, so the first selected days also have
        a preceding week; day-type filters still apply. With ``as_slicers``, a measure's condition
        overrides the filter and the grouping on its columns. No measure bypasses row-level
        security.
        """
        if not measures:
            raise ValueError("Name at least one measure.")
        if name := self.aggregate_for(measures, by, where, row_rules):
            aggregate = self.aggregates[name]
            return aggregate.query(
                measures, by, where, row_rules, as_slicers, pool_blanks
            )

        selected, where = self.measures.pick(*measures), where or {}
        df = self._with_columns(self._mentioned(measures, by, where, row_rules))
        if row_rules is not None:
            df = df.where(
                reduce(or_, map(_build_filter_condition, row_rules), lit(False))
            )

        def apply_filters(ignored: Collection[str] = ()) -> DataFrame:
            filtered_df = df.where(_build_filter_condition(where, ignored))
            return filtered_df.fillna("", list(by)) if pool_blanks else filtered_df

        trends = {
            n: m
            for n, m in selected.items()
            if isinstance(m, OverTime) and m.looks_back
        }
        overrides = {
            n: m for n, m in self.own_conditions.items() if as_slicers and n in selected
        }
        aggs, exprs = _group_aggregates_by_ignored_filters(overrides, {*by, *where})
        plain = {
            name: m for name, m in selected.items() if name not in {*trends, *overrides}
        }
        # The placeholder count produces the groups even when there is no other aggregate.
        result = summarize(
            apply_filters(), by, plain | aggs.pop((), {}) or {"_facts": "count(*)"}
        )
        for name, trend in trends.items():
            series_keys = self._series(trend, by)
            trend_df = trend.evaluate(
                apply_filters(self.date_ranges), series_keys, name
            )
            result = attach(result, trend_df, series_keys)
        for ignored_cols, group_aggs in aggs.items():
            keys = [key for key in by if key not in ignored_cols]
            result = attach(
                result, summarize(apply_filters(ignored_cols), keys, group_aggs), keys
            )
        return result.select(
            *by, *(exprs.get(name, col(name)).alias(name) for name in selected)
        )

    def _mentioned(
        self,
        measures: Sequence[str],
        by: Sequence[str],
        where: Filters,
        row_rules: Sequence[Filters] | None,
    ) -> set[str]:
        selected = self.measures.pick(*measures).values()
        ranked_cols = [
            measure.column for measure in selected if isinstance(measure, MostFrequent)
        ]
        required_cols = {*by, *where, *ranked_cols}.union(*row_rules or ())
        if unknown := sorted(required_cols - self.columns):
            raise ValueError(
                f"Unknown columns {unknown}; choose from {sorted(self.columns)}."
            )
        return required_cols

    def _series(self, trend: OverTime, by: Sequence[str]) -> list[str]:
        """Return a trend's period and key columns. At daily grain, day type is only a label."""
        labels = {*self.date_ranges, *(() if trend.monthly else self.day_kinds)} - {
            trend.period
        }
        return [key for key in by if key not in labels]

    def _with_columns(self, wanted: set[str]) -> DataFrame:
        df = self.facts
        for key, dimension in self.dimensions.items():
            if attributes := sorted(
                wanted.intersection(dimension.columns) - set(df.columns)
            ):
                df = lookup(df, dimension.select(key, *attributes), key)
        return df


def _ratio_sql(terms: Sequence[str]) -> str:
    return f"try_divide({', '.join(terms)})" if len(terms) > 1 else terms[0]


def _group_aggregates_by_ignored_filters(
    measures: Mapping[str, OwnCondition], slicer_cols: set[str]
) -> tuple[dict[tuple[str, ...], dict[str, str]], dict[str, Column]]:
    """Return the aggregates grouped by the slicers they ignore, and each measure's expression."""
    aggs, exprs = defaultdict(dict), {}
    for name, measure in measures.items():
        aliases = [f"_{name}_{i}" for i in range(len(measure.terms))]
        for alias, term in zip(aliases, measure.terms):
            aggs[tuple(sorted(slicer_cols.intersection(term.columns)))][
                alias
            ] = term.aggregate
        exprs[name] = expr(_ratio_sql(aliases))
    return aggs, exprs


def _build_filter_condition(filters: Filters, ignored: Collection[str] = ()) -> Column:
    def build_condition(
        name: str, allowed: Collection[object] | DataFrame | Column
    ) -> Column:
        if isinstance(allowed, Column):
            return allowed
        if isinstance(allowed, DataFrame | str):
            return col(name).isin(allowed)
        return col(name).isin(list(allowed))

    conditions = (
        build_condition(name, filters[name]) for name in filters if name not in ignored
    )
    return reduce(and_, conditions, lit(True))

"""Cross-filtering between related tables, with per-request overrides of the filter direction.

A filter propagates one relationship at a time and never back along the same one: each table it
reaches is semi-joined to the filtered rows of the previous table. Null keys never match, and
multiple matches never duplicate a row. Unreachable tables are left unfiltered.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import eq
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tenantlens.operators.joins import attach, lookup, union_all

ONE_WAY, TWO_WAY, INACTIVE = FLOWS = ("one_way", "two_way", "inactive")


@dataclass(frozen=True)
class Relationship:
    """A relationship in which ``source`` filters ``target`` on the join key ``key``.

    Set ``target_key`` if the column has a different name in the target. The key must be unique in
    the source unless ``many_to_many`` is set.
    """

    source: str
    target: str
    key: str
    target_key: str | None = None
    flow: str = ONE_WAY
    many_to_many: bool = False

    def __post_init__(self) -> None:
        if self.flow not in FLOWS:
            raise ValueError(f"Unknown flow {self.flow!r}; choose from {list(FLOWS)}.")


class SumMetric(NamedTuple):
    """The sum of SQL expression ``term`` over a table's filtered rows; a row count by default."""

    table: str
    term: str = "1"


SumMetrics = Mapping[str, SumMetric]


class _Edge(NamedTuple):
    """One direction of a relationship."""

    relationship: str
    origin: str
    origin_key: str
    table: str
    key: str
    has_unique_origin: bool


_FilterPath = tuple[_Edge, ...]


@dataclass(frozen=True)
class RelatedTables:
    """Named tables and relationships. At most one filter path is allowed between two tables."""

    tables: Mapping[str, DataFrame]
    relationships: Mapping[str, Relationship]

    def using(self, flows: Mapping[str, str]) -> "RelatedTables":
        """Return a copy with the filter directions of the named relationships overridden.

        If this creates a second path to a table, the last relationship on the path without
        overrides is deactivated. If both paths have overrides, the request is ambiguous and raises
        ``ValueError``.
        """
        _validate_names("relationships", flows, self.relationships)
        overrides = {
            name: replace(self.relationships[name], flow=flow)
            for name, flow in flows.items()
        }
        model = replace(self, relationships={**self.relationships, **overrides})
        while paths := model._rival_routes():
            path_names = [[edge.relationship for edge in path] for path in paths]
            default_paths = [
                names
                for names in path_names
                if names and flows.keys().isdisjoint(names)
            ]
            if len(default_paths) != 1:
                raise ValueError(
                    f"A filter has two routes to {paths[0][-1].table}: {path_names}."
                )
            last = default_paths[0][-1]
            deactivated = {last: replace(model.relationships[last], flow=INACTIVE)}
            model = replace(model, relationships={**model.relationships, **deactivated})
        return model

    def under(self, slicers: Mapping[str, Column]) -> "RelatedTables":
        """Return a copy with the per-table ``slicers`` applied and propagated to related tables."""
        _validate_names("tables", slicers, self.tables)
        model = self.using({})
        filtered = {name: model._kept(name, slicers) for name in self.tables}
        filtered = {name: df for name, df in filtered.items() if df is not None}
        return replace(self, tables={**self.tables, **filtered})

    def totals(self, metrics: SumMetrics) -> DataFrame:
        """Return a single row with the grand total of each metric."""
        tables = dict.fromkeys(metric.table for metric in metrics.values())
        metric_dfs = [
            self.tables[name].select(_metric_columns(metrics, name)) for name in tables
        ]
        return _summed(metric_dfs, []).fillna(0).select(*metrics)

    def breakdown(
        self, metrics: SumMetrics, table: str, by: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the metrics for each value of ``by`` in ``table``, as if sliced on that value.

        Only metrics of reachable tables are included; ``completed`` adds the rest. All groups are
        computed together. Group labels are propagated and metrics are pre-aggregated towards the
        unique side of each join, so a key with many labels and many rows never causes a row
        explosion.
        """
        _validate_names("tables", [table], self.tables)
        labels = struct(*(value.alias(name) for name, value in by.items()))
        df = self.tables[table].withColumn("_labels", labels)
        agg_df = _summed(list(self.using({})._shares(metrics, table, df)), ["_labels"])
        reachable_metrics = [name for name in metrics if name in agg_df.columns]
        return agg_df.fillna(0, reachable_metrics).select(
            "_labels.*", *reachable_metrics
        )

    def completed(
        self, breakdowns: Sequence[DataFrame], metrics: SumMetrics
    ) -> DataFrame:
        """Union the breakdowns, filling metrics of unreachable tables with their grand totals."""
        df = union_all(breakdowns)
        totals_df = self.totals(metrics).select(struct(*metrics).alias("_totals"))
        existing = {name: [name] if name in df.columns else [] for name in metrics}
        filled = (
            coalesce(*existing[name], f"_totals.{name}").alias(name) for name in metrics
        )
        labels = (name for name in df.columns if name not in metrics)
        return attach(df, totals_df, keys=[]).select(*labels, *filled)

    def _steps(self) -> Iterator[_Edge]:
        for name, rel in self.relationships.items():
            source = (rel.source, rel.key)
            target = (rel.target, rel.target_key or rel.key)
            if rel.flow != INACTIVE:
                yield _Edge(name, *source, *target, not rel.many_to_many)
            if rel.flow == TWO_WAY:
                yield _Edge(name, *target, *source, False)

    def _onward(self, table: str, incoming_rel: str | None) -> list[_Edge]:
        return [
            e
            for e in self._steps()
            if e.origin == table and e.relationship != incoming_rel
        ]

    def _rival_routes(self) -> tuple[_FilterPath, _FilterPath] | None:
        """Find two paths that diverge and reconverge, if any. For a cycle, the second is empty."""
        for start in self.tables:
            paths: dict[str, _FilterPath] = {start: ()}
            queue = [(edge,) for edge in self._onward(start, None)]
            for path in queue:
                last = path[-1]
                if last.table in paths:
                    prefix_len = sum(map(eq, path, paths[last.table]))
                    return path[prefix_len:], paths[last.table][prefix_len:]
                paths[last.table] = path
                queue += [
                    (*path, edge)
                    for edge in self._onward(last.table, last.relationship)
                ]
        return None

    def _kept(
        self, table: str, slicers: Mapping[str, Column], excluded_rel: str | None = None
    ) -> DataFrame | None:
        """Apply all filters not propagated via ``excluded_rel``; return None if none apply."""
        df = self.tables[table].where(slicers.get(table, lit(True)))
        is_filtered = table in slicers
        for edge in self._steps():
            if edge.table == table and edge.relationship != excluded_rel:
                if (
                    origin_df := self._kept(edge.origin, slicers, edge.relationship)
                ) is not None:
                    keys = origin_df.select(
                        col(edge.origin_key).alias(edge.key)
                    ).distinct()
                    df = lookup(df, keys, edge.key, "left_semi").select(df.columns)
                    is_filtered = True
        return df if is_filtered else None

    def _shares(
        self,
        metrics: SumMetrics,
        table: str,
        df: DataFrame,
        incoming_rel: str | None = None,
    ) -> Iterator[DataFrame]:
        """Yield per-label metric contributions from ``df`` and every table reachable from it."""
        yield df.select("_labels", *_metric_columns(metrics, table))
        edges = self._onward(table, incoming_rel)
        for key in dict.fromkeys(edge.origin_key for edge in edges):
            label_keys_df = df.select("_labels", col(key).alias("_key")).distinct()
            sums = []
            for edge in (e for e in edges if e.origin_key == key):
                if self._adds_up(edge):
                    sums.append(self._per_key(metrics, edge))
                    continue
                target_df = self.tables[edge.table].withColumn("_key", col(edge.key))
                target_df = lookup(target_df, label_keys_df, "_key", "inner")
                yield from self._shares(
                    metrics, edge.table, target_df, edge.relationship
                )
            if sums:
                yield lookup(
                    label_keys_df, _summed(sums, ["_key"]), "_key", "inner"
                ).drop("_key")

    def _adds_up(self, edge: _Edge) -> bool:
        """Return whether the edge is additive: each downstream row maps to only one key value."""
        return all(
            (child.origin_key == edge.key or child.has_unique_origin)
            and self._adds_up(child)
            for child in self._onward(edge.table, edge.relationship)
        )

    def _per_key(self, metrics: SumMetrics, edge: _Edge) -> DataFrame:
        """Pre-aggregate all metrics downstream of an additive edge by its join key, ``_key``."""
        df = self.tables[edge.table].withColumn("_key", col(edge.key))
        dfs = [
            df.select(
                "_key", lit(1).alias("_own_rows"), *_metric_columns(metrics, edge.table)
            )
        ]
        for child in self._onward(edge.table, edge.relationship):
            child_df = self._per_key(metrics, child)
            if child.origin_key != edge.key:
                bridge_df = df.select("_key", col(child.origin_key).alias("_link"))
                child_df = bridge_df.join(
                    child_df.withColumnRenamed("_key", "_link"), "_link"
                )
            dfs.append(child_df.drop("_link"))
        return _summed(dfs, ["_key"]).where("_own_rows > 0").drop("_own_rows")


def _metric_columns(metrics: SumMetrics, table: str) -> list[Column]:
    return [expr(m.term).alias(name) for name, m in metrics.items() if m.table == table]


def _summed(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    df = union_all(dfs)
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums) if sums else df.distinct()


def _validate_names(
    kind: str, wanted: Iterable[str], known: Mapping[str, object]
) -> None:
    if unknown := sorted(set(wanted) - set(known)):
        raise ValueError(f"Unknown {kind} {unknown}; choose from {sorted(known)}.")

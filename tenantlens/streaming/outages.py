"""Incremental portal outage detection from a stream of probes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, isnull, lit, to_date, when

from tenantlens.operators.incremental import collect_partition_values
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.sieve import possibly_in
from tenantlens.plans.servers.portals import (
    find_down_runs,
    deduplicate_probes,
    extract_probes,
    filter_outages,
)
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder


class OutageTracker:
    """Tracks runs of consecutive failed probes, each in one of three states.

    Probes before the high-water mark (the latest timestamp seen) are *settled*. Probes at the mark
    are not, because a duplicate that landed earlier may still arrive. Runs that recovered within
    the settled probes are ``closed`` and partitioned by recovery date; the rest are ``carried`` to
    the next batch as one row each. ``current`` holds the carried runs with the latest probes
    applied. The cost of a batch therefore depends on its size, not on the length of an outage. A
    late probe triggers reprocessing only for its URL, and only from the start of the run that it
    may affect.
    """

    def __init__(self, out: OutputFolder):
        self._probes = out.stored_table(
            "portal_probes", Layout(["probe_date"], ["probed_at"])
        )
        self.result = out.stored_table("portal_down_runs", Layout(["state"]))

    def add(self, batch: DataFrame) -> None:
        """Open, extend and close runs based on the probes in a batch."""
        new_probes = extract_probes(batch).select(
            "url", "probed_at", "file_id", "is_up"
        )
        earliest_ts, latest_ts = _get_time_range(new_probes, "probed_at")
        if earliest_ts is None and self.result.exists:
            return
        self._probes.append(new_probes.withColumn("probe_date", to_date("probed_at")))
        self._probes.compact()

        settled_until = self.result.progress.get("settled_until")
        if not settled_until:
            self.result.replace(
                _classify_down_runs(self._probes.read(), latest_ts),
                settled_until=latest_ts,
            )
        elif earliest_ts >= settled_until:
            probes = self._probes_since(settled_until)
            carried_runs = self.result.read(["carried"])
            runs = _classify_down_runs(probes, latest_ts, carried_runs)
            self.result.replace(runs, ["carried", "current"], settled_until=latest_ts)
        else:
            late_probes = new_probes.where(col("probed_at") < settled_until)
            self._rewind(
                late_probes, earliest_ts, settled_until, max(latest_ts, settled_until)
            )

    def read(self, min_seconds: int) -> DataFrame:
        """Return all outages detected so far, both resolved and ongoing."""
        return filter_outages(
            self.result.read().where(col("state") != "carried"), min_seconds
        )

    def _probes_since(self, start_ts: str) -> DataFrame:
        days = [
            day
            for day in self._probes.partitions()
            if day >= start_ts.partition(" ")[0]
        ]
        return self._probes.read(days).where(col("probed_at") >= start_ts)

    def _rewind(
        self,
        late_probes: DataFrame,
        earliest_ts: str,
        settled_until: str,
        latest_ts: str,
    ) -> None:
        """Process new probes and recompute the runs that are open or end at or after a late probe."""
        first_late = late_probes.groupBy("url").agg(F.min("probed_at").alias("since"))
        is_stale = col("since").isNotNull() & (
            isnull("recovered_at") | (col("recovered_at") >= col("since"))
        )
        state = col("state")
        is_recent = ~state.startswith("closed") | (
            state >= f"closed_{earliest_ts.partition(' ')[0]}"
        )
        stale_runs = lookup(
            self.result.read().where(is_recent), first_late, "url"
        ).where(is_stale)
        replay_starts = first_late.union(
            stale_runs.select("url", "started_at")
        ).groupBy("url")
        replay_starts = checkpoint_dataframe(
            replay_starts.agg(F.min("since").alias("since"))
        )

        history = self._probes_since(_get_time_range(replay_starts, "since")[0])
        history = possibly_in(
            history.where(col("probed_at") < settled_until), replay_starts, "url"
        )
        history = lookup(history, replay_starts, "url").where(
            col("probed_at") >= col("since")
        )
        probes = self._probes_since(settled_until).unionByName(history.drop("since"))

        states = {"carried", "current", *collect_partition_values(stale_runs, "state")}
        valid_runs = (
            lookup(self.result.read(states), replay_starts, "url")
            .where(~is_stale)
            .drop("since")
        )
        runs = _classify_down_runs(
            probes, latest_ts, valid_runs.where(state == "carried")
        )
        closed_runs = valid_runs.where(state.startswith("closed"))
        self.result.replace(
            runs.unionByName(closed_runs), states, settled_until=latest_ts
        )


def _get_time_range(df: DataFrame, timestamp_col: str) -> tuple[str | None, str | None]:
    """Return the minimum and maximum timestamps as strings that sort chronologically."""
    pattern = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    bounds = (
        date_format(agg_func(timestamp_col), pattern) for agg_func in (F.min, F.max)
    )
    return tuple(df.agg(*bounds).first())


def _classify_down_runs(
    probes: DataFrame, latest_ts: str | None, carried_runs: DataFrame | None = None
) -> DataFrame:
    probes = deduplicate_probes(probes)
    is_settled = col("probed_at") < lit(latest_ts).cast("timestamp")
    settled_runs = checkpoint_dataframe(
        find_down_runs(probes.where(is_settled), carried_runs)
    )
    is_open = col("recovered_at").isNull()
    closed_state = date_format("recovered_at", "'closed_'yyyy-MM-dd")
    current_runs = find_down_runs(
        probes.where(~is_settled), settled_runs.where(is_open)
    )
    return union_all(
        [
            settled_runs.withColumn(
                "state", when(is_open, "carried").otherwise(closed_state)
            ),
            current_runs.withColumn("state", lit("current")),
        ]
    )

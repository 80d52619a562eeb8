"""Materialized daily aggregates of a stored table that are always up to date on read.

Each day's aggregates record a fingerprint of their source files. If late-arriving data or a purge
changes those files, the day is recomputed from the source until the next refresh persists it.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tenantlens.sources.stored import StoredTable


class DailyRollup:
    """``summed`` rows of ``source``, kept in ``table``. Both are partitioned by the day first."""

    def __init__(
        self,
        source: StoredTable,
        table: StoredTable,
        agg_fn: Callable[[DataFrame], DataFrame],
    ):
        self.table = table
        self._source = source
        self._summed = agg_fn

    def refresh(self) -> list[str]:
        """Overwrite changed days, drop deleted ones, and return the affected days."""
        fingerprints = self._states()
        stale = self.stale_days()
        if stale or not self.table.exists:
            self.table.replace(self._summed_anew(stale), stale, day_states=fingerprints)
        return stale

    def read(self) -> DataFrame:
        """Return up-to-date aggregates, recomputing only the stale days from the source."""
        stale = self.stale_days()
        stored_df = self.table.read(set(self.table.partitions()).difference(stale))
        return stored_df.unionByName(self._summed_anew(stale)) if stale else stored_df

    def stale_days(self) -> list[str]:
        """Return the days whose stored aggregates may be out of sync with the source."""
        current = self._states()
        stored = self.table.progress.get("day_states", {})
        return sorted(
            day for day in current | stored if current.get(day) != stored.get(day)
        )

    def _summed_anew(self, days: Sequence[str]) -> DataFrame:
        partitions = [
            name for name in self._source.partitions() if name.startswith(tuple(days))
        ]
        return self._summed(self._source.read(partitions))

    def _states(self) -> dict[str, str]:
        """Fingerprint each day by hashing its folder names; the files within are immutable."""
        digests = defaultdict(lambda: hashlib.blake2b(digest_size=8))
        for folder in sorted(self._source.folders()):
            digests[folder.split("/")[1].partition("=")[2]].update(folder.encode())
        return {day: digest.hexdigest() for day, digest in digests.items()}

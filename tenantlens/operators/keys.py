"""An index of all previously seen keys, for checking a load without shuffling the stored keys."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.catalog import INTERNAL_COLUMNS, declared
from tenantlens.sources.layout import Buckets, Layout
from tenantlens.sources.outputs import OutputFolder

# Up to this many keys are looked up with an IN filter, enabling bucket pruning and page skipping.
SMALL_KEY_SET_THRESHOLD = 500
# Per-task limits: keys held in an in-memory hash table, and stored keys scanned.
HASHED_KEYS_PER_BUCKET = 1_000_000
STORED_KEYS_PER_BUCKET = 20_000_000
WRITES_PER_PART = 50


class KeyIndex:
    """A stored ``table`` bucketed by ``key``, with optional extra columns.

    Bucketing matches Spark's hash partitioning, so a join only shuffles the incoming keys.
    The bucket count starts at the session's shuffle partition count and grows with the index.
    """

    def __init__(self, out: OutputFolder, name: str, key: str):
        self.key = key
        self.table = out.stored_table(name)
        default_buckets = int(out.spark.conf.get("spark.sql.shuffle.partitions"))
        self._use_buckets(self.table.progress.get("buckets", default_buckets))

    def known(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the distinct keys of ``rows`` currently indexed, with the given index ``columns``.

        Null keys never match.
        """
        keys = rows.select(self.key).dropna()
        if not self.table.partitions() or not (num_keys := keys.count()):
            return (
                self.table.read([]).select(self.key, *columns)
                if columns
                else keys.limit(0)
            )
        with declared(self.table) as stored:
            if num_keys <= SMALL_KEY_SET_THRESHOLD:
                matched = stored.where(
                    col(self.key).isin([key for (key,) in keys.collect()])
                )
            else:
                fits_in_memory = num_keys <= self.buckets * HASHED_KEYS_PER_BUCKET
                lookup_keys = keys.distinct().repartition(self.buckets, self.key)
                lookup_keys = lookup_keys.hint(
                    "shuffle_hash" if fits_in_memory else "merge"
                )
                matched = stored.join(lookup_keys, self.key, "left_semi")
            return checkpoint_dataframe(matched.select(self.key, *columns).distinct())

    def add(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows without checking for existing keys."""
        part = lit(self.table.progress.get("part", 0))
        metadata = {"buckets": self.buckets, INTERNAL_COLUMNS: ["part"]}
        self.table.append(rows.withColumn("part", part), **metadata, **progress)

    def add_new(self, rows: DataFrame, **progress: Any) -> None:
        """Append rows whose key is not yet indexed. ``rows`` must be unique on the key."""
        if self.table.partitions():
            rows = checkpoint_dataframe(rows)
            rows = rows.join(self.known(rows), self.key, "left_anti")
        self.add(rows, **progress)

    def added_since(self, version: int) -> DataFrame:
        """Return the rows added after the given table version, for incremental consumers."""
        version = max(version, self.table.progress.get("dealt_anew", 0))
        return self.table.read(after_version=version).drop("part")

    def tidy(self) -> None:
        """Periodically compact recent writes, or rebucket the table if it needs more buckets.

        Either way, a row is rewritten only a few times overall. Consumers of ``added_since`` must
        be caught up before this is called.
        """
        table = self.table
        if table.version - table.progress.get("part", 0) < WRITES_PER_PART:
            return
        if (
            required_buckets := -(-table.count() // STORED_KEYS_PER_BUCKET)
        ) > self.buckets:
            self._use_buckets(4 * required_buckets)
            rows = table.read().withColumn("part", lit(0))
            table.replace(rows, buckets=self.buckets, dealt_anew=table.version + 1)
        else:
            table.compact(max_writes=1)
        table.drop([], part=table.version)

    def _use_buckets(self, num_buckets: int) -> None:
        self.buckets = num_buckets
        self.table.layout = Layout(["part"], buckets=Buckets(self.key, num_buckets))

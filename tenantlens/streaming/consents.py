"""Maintain the data-sharing bridge table from the stream of customer consent decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tenantlens.functions.text import is_true
from tenantlens.plans.sharing.consent import get_latest_decisions
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder

_COMMITS_PER_PART = 50


class ConsentBridge:
    """Tracks the latest decision per customer and business line, regardless of arrival order.

    The table is merge-on-read: each batch appends its latest decisions to a recent partition, and
    readers deduplicate across partitions. A full partition is compacted once. When the recent
    partitions outgrow the ``settled`` one, all are merged into it. Amortised write amplification
    therefore stays low, regardless of table size.
    """

    def __init__(self, out: OutputFolder):
        self.result = out.stored_table(
            "consent_bridge", Layout(["part"], ["customer_id"])
        )

    def add(self, batch: DataFrame) -> None:
        """Append the batch's latest decisions, compacting and merging partitions as needed."""
        table = self.result
        partition_index, commit_count = divmod(table.version, _COMMITS_PER_PART)
        if not commit_count:
            table.compact(max_writes=1)
        partition = f"recent_{partition_index}" if table.partitions() else "settled"
        table.append(get_latest_decisions(batch).withColumn("part", lit(partition)))
        if (
            partition != "settled"
            and table.count() > 2 * table.read(["settled"]).count()
        ):
            table.replace(
                get_latest_decisions(table.read()).withColumn("part", lit("settled"))
            )

    def read(self) -> DataFrame:
        """Return the bridge table. Withdrawn consents keep their row, with ``shared`` false."""
        return get_latest_decisions(self.result.read()).select(
            "customer_id",
            "business_line",
            "bridge_id",
            "consent",
            "consent_at",
            "sharing_scope",
            is_true("consent").alias("shared"),
        )

"""Versioned (SCD Type 2) history of each customer's data sharing consent."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lit, struct, when

from tenantlens.functions.text import is_true
from tenantlens.functions.times import utc
from tenantlens.operators.incremental import append_new
from tenantlens.operators.joins import lookup, union_all
from tenantlens.operators.ordered import with_previous, with_running_total
from tenantlens.operators.ranking import get_first_per_key
from tenantlens.operators.sieve import possibly_in
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.stored import StoredTable

_CONSENT_KEY = ["customer_id", "business_line"]
_VERSION_KEY = [*_CONSENT_KEY, "version_no"]


def build_consent_versions(decisions: DataFrame) -> DataFrame:
    """Collapse consecutive decisions with the same state into versions, per customer and business line.

    Null timestamps sort first, and ties are resolved by keeping the highest ``bridge_id``.
    A version is valid from its first decision (inclusive) to the start of the next (exclusive).
    """
    is_shared = is_true("consent")
    state = struct(
        is_shared.alias("shared"), when(is_shared, col("sharing_scope")).alias("scope")
    )
    deduped = get_first_per_key(
        decisions, [*_CONSENT_KEY, "consent_at"], [desc("bridge_id")]
    )
    deduped = deduped.select(
        *_CONSENT_KEY, "bridge_id", "consent_at", state.alias("state")
    )
    lagged = with_previous(deduped, {"before": "state"}, _CONSENT_KEY, ["consent_at"])
    lagged = lagged.withColumn("opens", ~col("state").eqNullSafe(col("before")))
    change_flag = col("opens").cast("int")
    versioned = with_running_total(
        lagged, "version_no", change_flag, _CONSENT_KEY, ["consent_at"]
    )

    end_times = versioned.where("opens AND version_no > 1").select(
        *_CONSENT_KEY,
        (col("version_no") - 1).alias("version_no"),
        col("consent_at").alias("valid_to"),
    )
    return (
        union_all([versioned, end_times])
        .groupBy(*_CONSENT_KEY, col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max("state.shared").alias("shared"),
            F.max("state.scope").alias("sharing_scope"),
            expr("max(bridge_id) FILTER (WHERE opens) AS bridge_id"),
            expr("max(consent_at) FILTER (WHERE opens) AS valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.max("valid_to").isNull().alias("is_current"),
            count("opens").alias("decisions"),
        )
    )


class ConsentHistory:
    """Append-only store of consent decisions and the versions derived from them.

    Each load with new decisions creates a *revision* containing only the versions that
    changed. Nothing is overwritten, so auditors can also query the history as of an earlier
    revision.
    """

    def __init__(self, out: OutputFolder):
        self._decisions = out.stored_table("consent_decisions")
        self.table = out.stored_table("consent_history")

    @property
    def revision(self) -> int:
        """The number of loads that contained new decisions."""
        return self.table.progress.get("revision", 0)

    def add(self, load: DataFrame) -> None:
        """Ingest decisions, handling late arrivals and duplicates, and update only affected customers."""
        duplicate_prefilter = partial(possibly_in, wanted=load, key="bridge_id")
        append_new(
            self._decisions, load, ["bridge_id"], possible_copies=duplicate_prefilter
        )
        new_decisions = self._decisions.read(
            after_version=self.table.progress.get("decisions_version", 0)
        )
        if (has_new := not new_decisions.isEmpty()) or not self.table.exists:
            revision = self.revision + has_new
            changes = self._changes(new_decisions.select(_CONSENT_KEY)).withColumn(
                "revision", lit(revision)
            )
            self.table.append(
                changes, revision=revision, decisions_version=self._decisions.version
            )
            self._decisions.compact()
            self.table.compact()

    def versions(self, revision: int | None = None) -> DataFrame:
        """Return the consent versions as of ``revision``, defaulting to the latest."""
        revision_filter = col("revision") <= (
            self.revision if revision is None else revision
        )
        return _get_effective_versions(self.table.read().where(revision_filter))

    def bridge_at(self, instant: datetime, revision: int | None = None) -> DataFrame:
        """Return the versions valid at ``instant``, for customers who had made a decision by then."""
        is_out_of_range = (col("valid_from") > utc(instant)) | (
            col("valid_to") <= utc(instant)
        )
        return self.versions(revision).where(~is_true(is_out_of_range))

    def _changes(self, affected_keys: DataFrame) -> DataFrame:
        """Return new and updated versions for these keys, plus ``withdrawn`` tombstones for merged ones."""

        def read_affected_rows(table: StoredTable) -> DataFrame:
            candidates = possibly_in(table.read(), affected_keys, "customer_id")
            return lookup(
                candidates, affected_keys.distinct(), _CONSENT_KEY, "left_semi"
            )

        current = build_consent_versions(read_affected_rows(self._decisions))
        if not self.table.exists:
            return current.withColumn("withdrawn", lit(False))
        payload = struct(
            *(name for name in current.columns if name not in _VERSION_KEY)
        )
        previous = _get_effective_versions(read_affected_rows(self.table)).select(
            *_VERSION_KEY, payload.alias("before")
        )
        joined = current.select(*_VERSION_KEY, payload.alias("now")).join(
            previous, _VERSION_KEY, "full"
        )
        changed = joined.where("now IS DISTINCT FROM before")
        return changed.select(*_VERSION_KEY, "now.*", isnull("now").alias("withdrawn"))


def _get_effective_versions(history: DataFrame) -> DataFrame:
    latest = get_first_per_key(history, _VERSION_KEY, [desc("revision")])
    return latest.where("NOT withdrawn").drop("withdrawn", "revision")

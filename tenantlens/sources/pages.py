"""Parse raw admin API pages landed by a collector and extract their records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    zeroifnull,
)

from tenantlens.functions.text import is_non_empty, is_true, null_to_empty
from tenantlens.operators.ranking import get_first_per_key
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources.tables import repartition_small_input

# The fields under which the APIs put a page's records, in order of precedence.
ENVELOPE_FIELDS = ("value", "workspaces", "itemEntities", "items", "capacities")

# Workspaces, items and capacities each have a subset of these fields.
_INVENTORY_RECORD = """
    id: string, name: string, displayName: string, type: string, state: string, capacityId: string,
    workspaceId: string, description: string, sku: string, region: string, admins: array<string>
"""

# Refresh metrics are declared as strings and cast later, so that ``true`` is not read as 1.
RECORD_SCHEMAS = {
    "workspaces": _INVENTORY_RECORD,
    "items": _INVENTORY_RECORD,
    "capacities": _INVENTORY_RECORD,
    "refreshables": """
        id: string, name: string, kind: string, startTime: string, endTime: string,
        refreshCount: string, refreshFailures: string, averageDuration: string,
        medianDuration: string, refreshesPerDay: string,
        capacity: struct<id: string, displayName: string>,
        group: struct<id: string, name: string>, configuredBy: array<string>
    """,
    "signIns": """
        id: string, createdDateTime: string, userPrincipalName: string, userId: string,
        appDisplayName: string, appId: string, ipAddress: string, clientAppUsed: string,
        isInteractive: boolean, status: struct<errorCode: bigint>
    """,
    "directoryAudits": """
        id: string, activityDateTime: string, activityDisplayName: string, category: string,
        operationType: string, result: string,
        initiatedBy: struct<
            user: struct<userPrincipalName: string>, app: struct<displayName: string>
        >,
        targetResources: array<struct<displayName: string>>
    """,
}

_PAGE_KEYS = ("file_id", "source", "fetched_at")
_END_SENTINEL = "end of the landed page"


def filter_api_pages(files: DataFrame) -> DataFrame:
    """Filter landed files to admin API pages."""
    return files.where(col("source").isin(*RECORD_SCHEMAS))


def unwrap_pages(files: DataFrame) -> DataFrame:
    """Parse each API page and set its ``outcome``: ``http_error``, ``malformed`` or ``ok``.

    An ``ok`` page also has ``envelope``, the first of ``ENVELOPE_FIELDS`` to hold a non-empty
    array, and ``listing``, the array itself.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in
    # an array with a sentinel, which is the second element only if the body is one complete value.
    wrapped_body = concat(lit("["), "body", lit(f',"{_END_SENTINEL}"]'))
    is_http_ok = is_true(col("http_status") == 200)
    document = when(
        is_http_ok & col("body").rlike(r"^\s*\{"), try_parse_json(wrapped_body)
    )
    is_complete = try_variant_get("document", "$[1]", "string") == _END_SENTINEL

    outcome = (
        when(~is_http_ok, "http_error").when(is_complete, "ok").otherwise("malformed")
    )
    non_empty_fields = (
        when(
            try_variant_get("document", f"$[0].{name}[0]", "variant").isNotNull(), name
        )
        for name in ENVELOPE_FIELDS
    )
    envelope = when(is_complete, coalesce(*non_empty_fields))
    # Predicate pushdown on plain columns would duplicate their expression and parse the body again.
    # Filters cannot be pushed through a generator, so each body is parsed exactly once.
    result_cols = inline(
        array(struct(outcome.alias("outcome"), envelope.alias("envelope")))
    )
    listing = try_variant_get("document", concat(lit("$[0]."), "envelope"), "variant")
    return (
        repartition_small_input(filter_api_pages(files))
        .withColumn("document", document)
        .select(*_PAGE_KEYS, "document", result_cols)
        .select(*_PAGE_KEYS, "outcome", "envelope", listing.alias("listing"))
    )


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Count the total records and the records without an id in each unwrapped page."""
    ids = try_variant_get("listing", "$", "array<struct<id: string>>")["id"]
    counts = {
        "record_count": array_size("ids"),
        "records_without_id": array_size(
            F.filter("ids", lambda value: null_to_empty(value) == "")
        ),
    }
    return (
        pages.withColumn("ids", ids)
        .withColumns(
            {name: zeroifnull(count).cast("bigint") for name, count in counts.items()}
        )
        .drop("listing", "ids")
    )


def explode_records(pages: DataFrame, record_type: str = "variant") -> DataFrame:
    """Explode unwrapped pages to one row per ``record``, with its file and 0-based ``position``."""
    records = try_variant_get("listing", "$", f"array<{record_type}>")
    return pages.select(*_PAGE_KEYS, posexplode(records).alias("position", "record"))


def extract_records(files: DataFrame, *sources: str) -> DataFrame:
    """Extract all records as ``record`` structs. The sources must share one declared schema."""
    (schema,) = {RECORD_SCHEMAS[source] for source in sources}
    return explode_records(
        unwrap_pages(_filter_successful_pages(files, sources)), f"struct<{schema}>"
    )


def extract_latest_records(
    files: DataFrame, *sources: str, identified_only: bool = False
) -> DataFrame:
    """Extract the records of each source's latest non-empty run.

    With ``identified_only``, records without an id are ignored. The most recent run nearly always
    has records, in which case no older pages are parsed.
    """
    pages = _filter_successful_pages(files, sources)

    def extract_valid_records(page_subset: DataFrame) -> DataFrame:
        records = extract_records(page_subset, *sources)
        return records.where(is_non_empty("record.id")) if identified_only else records

    latest = checkpoint_dataframe(
        extract_valid_records(pages.where(_build_latest_run_filter(pages)))
    )
    found_sources = latest.agg(collect_set("source")).first()[0]
    if set(found_sources) == set(sources):
        return latest
    older = extract_valid_records(pages.where(~col("source").isin(found_sources)))
    return latest.unionByName(
        extract_valid_records(pages.where(_build_latest_run_filter(older)))
    )


def deduplicate_records(records: DataFrame, per_run: bool = False) -> DataFrame:
    """Flatten records and keep the earliest per source and non-empty id, overall or per run."""
    flattened = records.select(*_PAGE_KEYS, "position", "record.*").where(
        is_non_empty("id")
    )
    keys = ["id", "source", "fetched_at"] if per_run else ["id", "source"]
    return get_first_per_key(flattened, keys, ["fetched_at", "file_id", "position"])


def _filter_successful_pages(files: DataFrame, sources: Sequence[str]) -> DataFrame:
    return files.where(col("source").isin(*sources) & (col("http_status") == 200))


def _build_latest_run_filter(df: DataFrame) -> Column:
    """Build a predicate matching each source's latest run, so the scan can skip all other runs."""
    latest_runs = df.groupBy("source").agg(unix_micros(F.max("fetched_at"))).collect()
    predicates = (
        (col("source") == source) & (col("fetched_at") == timestamp_micros(lit(micros)))
        for source, micros in latest_runs
    )
    return reduce(or_, predicates, lit(False))

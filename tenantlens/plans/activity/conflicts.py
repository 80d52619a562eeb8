"""Detection of duplicate audit events that conflict with the archived version.

The archive keeps the first row of an event and drops duplicates without comparing them. Audit logs
should be immutable, so auditors need to know when a later fetch returns different values, such as
a failure that has become a success.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    lower,
    sha2,
    to_json,
    unhex,
)

from tenantlens.operators.joins import lookup
from tenantlens.operators.sieve import possibly_in
from tenantlens.session import checkpoint_dataframe

# Ingestion metadata and the raw ID; all other columns are the event payload.
_EXCLUDED_COLUMNS = ("row_id", "fetched_at", "id")


def find_conflicts(raw_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return one row per archived event, ``field`` and conflicting value in ``raw_df``.

    Values are compared exactly, as strings, and null differs from the empty string. ``copies``
    counts the rows with that value and ``first_fetched_at`` is its earliest fetch time. Nearly all
    duplicates match, so hashes are compared first and full rows are shuffled only for conflicting
    events.
    """
    fields = [name for name in raw_df.columns if name not in _EXCLUDED_COLUMNS]
    values = array(*(col(name).cast("string") for name in fields))
    fetched = raw_df.select(
        lower("id").alias("event_id"), "fetched_at", values.alias("told")
    )
    archived = archive_df.select(
        "event_id", col("row_id").alias("archived_row_id"), values.alias("kept")
    )
    conflict_ids = checkpoint_dataframe(_find_conflicting_event_ids(fetched, archived))

    versions = possibly_in(fetched, conflict_ids, "event_id").groupBy(
        "event_id", "told"
    )
    versions = versions.agg(
        count("*").alias("copies"), F.min("fetched_at").alias("fetched_at")
    )
    joined = lookup(
        versions, possibly_in(archived, conflict_ids, "event_id"), "event_id", "inner"
    )
    by_field = inline(arrays_zip(lit(fields), "kept", "told"))
    diff_cols = ("field", "archived_value", "copy_value")
    return (
        joined.select("*", by_field.alias(*diff_cols))
        .where(~col("archived_value").eqNullSafe(col("copy_value")))
        .groupBy("event_id", "archived_row_id", *diff_cols)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )


def _find_conflicting_event_ids(fetched: DataFrame, archived: DataFrame) -> DataFrame:
    def hash_rows(df: DataFrame, column: str) -> DataFrame:
        return df.select("event_id", unhex(sha2(to_json(column), 256)).alias(column))

    joined = lookup(
        hash_rows(fetched, "told"), hash_rows(archived, "kept"), "event_id", "inner"
    )
    return joined.where(col("told") != col("kept")).select("event_id").distinct()

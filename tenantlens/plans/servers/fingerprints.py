"""File sizes and SHA-256 hashes for detecting changes and corruption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, sha2, upper, when

from tenantlens.operators.ordered import with_previous
from tenantlens.session import checkpoint_dataframe


def build_landing_manifest(files: DataFrame) -> DataFrame:
    """Fingerprint each landed file body and compare it with the previous version of that path."""
    files_with_body = files.where(col("body").isNotNull())
    # The comparison reads its input twice, so checkpoint to hash each body only once.
    fingerprints = checkpoint_dataframe(
        files_with_body.select(
            "file_id", "path", "fetched_at", *fingerprint_columns("body")
        )
    )
    manifest = with_previous(
        fingerprints,
        {"previous_sha256": "sha256"},
        keys=["path"],
        order=["fetched_at", "file_id"],
    )
    return manifest.withColumn("status", _change_status())


def fingerprint_columns(content_col: str) -> list[Column]:
    """Return ``size_bytes`` and uppercase ``sha256`` expressions for a text or binary column."""
    return [
        octet_length(content_col).cast("bigint").alias("size_bytes"),
        upper(sha2(content_col, 256)).alias("sha256"),
    ]


def _change_status() -> Column:
    return (
        when(col("previous_sha256").isNull(), "new")
        .when(col("sha256") == col("previous_sha256"), "unchanged")
        .otherwise("changed")
    )

"""CSV and JSON readers, with read and write options that round-trip every value exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantlens.functions.text import Replacements
from tenantlens.session import configure_session
from tenantlens.sources.files import FileSystem
from tenantlens.sources.tables import empty_table

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180 quoting: quotes are escaped by doubling, and backslashes are literal.
_CSV = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

CSV_WRITE_OPTIONS = {
    **_CSV,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": _TIMESTAMP_FORMAT,
}

# Disable two options by setting them to a Unicode noncharacter. A quoted "" then stays an empty
# string while an unquoted empty field is null, and a NUL before a quote is not read as an escape.
_NON_CHARACTER = chr(0xFFFF)

CSV_READ_OPTIONS = {
    **_CSV,
    "multiLine": True,
    "nullValue": _NON_CHARACTER,
    "charToEscapeQuoteEscaping": _NON_CHARACTER,
    "locale": "en-US",
    "enforceSchema": False,
    "mode": "FAILFAST",
}

JSON_WRITE_OPTIONS = {"timestampFormat": _TIMESTAMP_FORMAT, "ignoreNullFields": False}

# Capped because replacements are collected to the driver and each is applied to every value.
MAX_REPLACEMENTS = 10_000


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    separator: str = ",",
    missing_ok: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files or directories, failing on headers or values that do not match ``schema``.

    Missing paths raise an error, or are skipped if ``missing_ok`` is set. Multiline parsing makes
    files non-splittable, so large tables should be stored as many files to be read in parallel.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if missing_ok and paths:
        paths = list(filter(FileSystem(spark, paths[0]).exists, paths))
    if not paths:
        return empty_table(spark, schema)
    reader = (
        configure_session(spark)
        .read.schema(schema)
        .options(**{**CSV_READ_OPTIONS, **options})
    )
    return reader.csv(paths, sep=separator)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, failing on records that do not match ``schema``."""
    return configure_session(spark).read.schema(schema).json(path, mode="FAILFAST")


def read_replacements(spark: SparkSession, path: str) -> Replacements:
    """Read a ``From,To`` CSV file of text replacements, preserving row order.

    A file with more than ``MAX_REPLACEMENTS`` rows is rejected without being read in full.
    """
    rows = read_csv(spark, path, "`From` string, `To` string").take(
        MAX_REPLACEMENTS + 1
    )
    if len(rows) > MAX_REPLACEMENTS:
        raise ValueError(f"{path} has more than {MAX_REPLACEMENTS} replacements.")
    return [(old, new or "") for old, new in rows if old]

"""Helpers for percent-encoding and for building report render URLs and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    instr,
    left,
    lit,
    ltrim,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from tenantlens.functions.text import ColumnOrName, null_to_empty, replace_in_order

# Replacements that convert Spark's form encoding to RFC 3986 percent-encoding.
_FORM_TO_URI = (("+", "%20"), ("*", "%2A"), ("%7E", "~"))
# RFC 3986 reserved characters.
_RESERVED = ":/?#[]@!$&'()*+,;="


def escape_value(text: ColumnOrName) -> Column:
    """Percent-encode everything but ASCII letters, digits and ``-._~``."""
    return replace_in_order(url_encode(text), _FORM_TO_URI)


def escape_path(text: ColumnOrName) -> Column:
    """Percent-encode like ``escape_value``, but preserve reserved URI characters."""
    # Double-encode all other escapes so that a single decode restores only the safe characters.
    safe_hex_pattern = "|".join(f"{ord(char):02X}" for char in f"{_RESERVED}~")
    double_encoded = regexp_replace(url_encode(text), f"%(?!{safe_hex_pattern})", "%25")
    return url_decode(replace(double_encoded, lit("+"), lit("%2520")))


def query_arguments(parameters: ColumnOrName) -> Column:
    """Convert ``a=1;b=x y`` to ``&a=1&b=x%20y``, dropping parameters with no name or no value."""

    def encode_parameter(pair: Column) -> Column:
        equals_pos = instr(pair, "=")
        name = left(pair, equals_pos)
        value = substr(pair, equals_pos + 1)
        return when(
            (equals_pos > 1) & (value != ""),
            concat(lit("&"), name, escape_value(value)),
        )

    return array_join(
        transform(split(null_to_empty(parameters), ";"), encode_parameter), ""
    )


def build_render_url(
    server_url: str, path: Column, render_format: Column, parameters: Column
) -> Column:
    """Build the report server URL that renders a report."""
    return concat(
        lit(f"{server_url}?"),
        escape_path(path),
        lit("&rs:Format="),
        render_format,
        lit("&rs:Command=Render"),
        query_arguments(parameters),
    )


def flat_file_name(path: Column, extension: Column) -> Column:
    """Flatten a catalog path to a file name: ``/Sales/North`` and ``PDF`` give ``Sales_North.PDF``."""
    stem = replace(ltrim(path, lit("/")), lit("/"), lit("_"))
    return concat(stem, lit("."), extension)

"""Normalise API request URIs to endpoints and classify them by functional category."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring_index,
    when,
)

from tenantlens.defaults import API_HOST
from tenantlens.functions.text import ColumnOrName, first_matching_label, is_non_empty

_GUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_PERIOD_ARGUMENT = r"(?i)\(period='[^']*'\)"

# Path substrings per category for the call tables, in order of precedence.
CALL_CATEGORIES = {
    "Identity": (
        "/users",
        "/groups",
        "/applications",
        "/servicePrincipals",
        "/directoryRoles",
    ),
    "Mail": ("/messages", "/sendMail", "/mailFolders"),
    "Calendar": ("/calendars", "/events", "/contacts"),
    "Files": ("/drive", "/sites"),
    "Teams": ("/teams", "/chats", "/channels"),
    "Reports": ("/reports",),
    "Security": ("/auditLogs", "/security"),
}

# The subset of substrings used for the endpoint dimension, in the same order of precedence.
REPORTING_CATEGORIES = {
    "Identity": (
        "/users",
        "/groups",
        "/applications",
        "/servicePrincipals",
        "/directoryRoles",
    ),
    "Mail": ("/messages", "/sendMail"),
    "Calendar": ("/calendars", "/contacts"),
    "Files": ("/drive",),
    "Teams": ("/teams", "/chats", "/channels"),
    "Reports": ("/reports",),
    "Security": ("/auditLogs",),
}

# API paths whose usage is audited, in order of precedence.
SENSITIVE_ENDPOINTS = ("/auditLogs", "/directoryRoles", "/security")


def endpoint(uri: ColumnOrName, host: str = API_HOST) -> Column:
    """Normalise a request URI to its endpoint template. Return null for a null or empty URI.

    Strips the versioned host, query string, period argument and trailing slashes, and replaces
    GUIDs with ``{id}``. The query string is stripped first because pagination tokens make it by far
    the longest part.
    """
    path = substring_index(uri, "?", 1)
    path = regexp_replace(path, f"(?i){re.escape(host)}/v[0-9.]+", "")
    path = regexp_replace(path, _GUID, "{id}")
    path = regexp_replace(path, _PERIOD_ARGUMENT, "")
    return when(is_non_empty(uri), rtrim(path, lit("/")))


def call_category(uri: ColumnOrName) -> Column:
    """Classify an API call by its full URI (case-sensitive)."""
    return when(
        is_non_empty(uri), first_matching_label(uri, CALL_CATEGORIES, "Other")
    ).otherwise("Unknown")


def reporting_category(path: ColumnOrName) -> Column:
    """Classify a path for the endpoint dimension (case-insensitive)."""
    return first_matching_label(path, REPORTING_CATEGORIES, "Other", ignore_case=True)


def sub_category(path: ColumnOrName) -> Column:
    """Extract the last path segment that is a resource name rather than an id, in lowercase."""
    return regexp_extract(lower(path), r"(?s)^.*/([a-z]+)(?:[/(]|\z)", 1)


def api_version(path: ColumnOrName, host: str = API_HOST) -> Column:
    """Return ``beta`` for preview endpoints, which retain their host prefix, otherwise ``v1.0``."""
    return when(lower(path).startswith(f"{host.lower()}/beta"), "beta").otherwise(
        "v1.0"
    )


def sensitive_area(uri: ColumnOrName) -> Column:
    """Return the first sensitive endpoint found in the URI path, or null if none matches."""
    rules = {area: (area,) for area in SENSITIVE_ENDPOINTS}
    return first_matching_label(substring_index(uri, "?", 1), rules, ignore_case=True)

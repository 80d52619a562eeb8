"""Classify audit events by operation category and user type."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from tenantlens.functions.text import ColumnOrName, first_matching_label

# Operation name keywords per category, in order of precedence.
OPERATION_CATEGORIES = {
    "Refresh": ("Refresh",),
    "Consultation": ("View",),
    "Export": ("Export",),
    "API Read": ("Get",),
    "API Write": ("Create", "Update", "Delete"),
}
OTHER_OPERATIONS = "Autre"


def operation_category(operation: ColumnOrName) -> Column:
    """Classify an operation by keywords in its name (case-sensitive)."""
    return first_matching_label(operation, OPERATION_CATEGORIES, OTHER_OPERATIONS)


def user_type_from_name(user_id: ColumnOrName, service_prefix: str = "sp-") -> Column:
    """Infer the user type from the user id prefix, for feeds that do not provide one."""
    is_service = lower(user_id).startswith(service_prefix.lower())
    return when(is_service, "ServicePrincipal").otherwise("Regular")

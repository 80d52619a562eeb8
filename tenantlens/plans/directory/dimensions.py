"""User, application and account dimensions, with one row per key to prevent join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit, lower

from tenantlens.defaults import OWN_TENANT_ID
from tenantlens.functions.text import normalize_case, is_non_empty, is_true
from tenantlens.operators.ranking import get_first_per_key


def filter_users(directory: DataFrame) -> DataFrame:
    """Return the directory's user rows."""
    return directory.where(col("object_type") == "user").select(
        "id",
        "display_name",
        "user_principal_name",
        "mail",
        "job_title",
        "department",
        "account_enabled",
    )


def filter_service_principals(directory: DataFrame) -> DataFrame:
    """Return the directory's service principal rows; an application may have several."""
    return directory.where(col("object_type") == "servicePrincipal").select(
        "id",
        "app_id",
        "display_name",
        "service_principal_type",
        "account_enabled",
        "app_owner_organization_id",
    )


def user_dimension(directory: DataFrame) -> DataFrame:
    """Build the user dimension, with one row per ``user_id``."""
    return filter_users(directory).withColumnRenamed("id", "user_id").drop("mail")


def get_user_departments(directory: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``department``, excluding the empty id, which means no user."""
    return (
        user_dimension(directory)
        .where(is_non_empty("user_id"))
        .select("user_id", "department")
    )


def application_dimension(
    directory: DataFrame, tenant_id: str = OWN_TENANT_ID
) -> DataFrame:
    """Build one row per ``app_id`` from its service principal with the smallest id.

    An application is external unless it is known to belong to ``tenant_id``.
    """
    principals = filter_service_principals(directory).where(is_non_empty("app_id"))
    return get_first_per_key(principals, ["app_id"], ["id"]).select(
        "app_id",
        "display_name",
        "account_enabled",
        "service_principal_type",
        col("app_owner_organization_id").alias("owner_tenant_id"),
        (normalize_case("app_owner_organization_id") != tenant_id.lower()).alias(
            "is_external"
        ),
    )


def get_application_names(directory: DataFrame) -> DataFrame:
    """Return the directory's application name lookup; see ``select_registered_names``."""
    return select_registered_names(application_dimension(directory))


def select_registered_names(applications: DataFrame) -> DataFrame:
    """Select ``app_id``, ``display_name`` and a ``registered`` flag to mark outer join matches."""
    return applications.select("app_id", "display_name", lit(True).alias("registered"))


def get_accounts(directory: DataFrame) -> DataFrame:
    """Return one row per sign-in address (``user_email``), ``enabled`` if any of its rows is."""
    by_email = _with_user_email(directory).groupBy("user_email")
    return by_email.agg(bool_or(is_true("account_enabled")).alias("enabled"))


def get_role_members(directory: DataFrame) -> DataFrame:
    """Return the distinct pairs of sign-in address (``user_email``) and ``role_name``."""
    user_roles = _with_user_email(directory).select(
        "user_email", explode("roles").alias("role_name")
    )
    return user_roles.where(is_non_empty("role_name")).distinct()


def _with_user_email(directory: DataFrame) -> DataFrame:
    accounts = directory.where(is_non_empty("user_principal_name"))
    return accounts.withColumn("user_email", lower("user_principal_name"))

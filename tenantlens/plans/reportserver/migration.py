"""Migrate permissions, data sources and subscriptions to the target report server."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    inline,
    lit,
    lower,
    nvl2,
    posexplode_outer,
    size,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from tenantlens.functions.text import (
    Replacements,
    is_true,
    null_to_empty,
    replace_in_order,
    value_for,
)
from tenantlens.plans.reportserver.catalog import (
    inventory_count_columns,
    explode_permissions,
)
from tenantlens.session import checkpoint_dataframe
from tenantlens.sources import schemas

# Default item-level roles on a newly installed report server.
STANDARD_ROLES = (
    "Browser",
    "Content Manager",
    "My Reports",
    "Publisher",
    "Report Builder",
)

# Delivery settings that contain email addresses.
RECIPIENT_SETTINGS = ("TO", "CC", "BCC")

PERMISSIONS_EXPORT_SCHEMA = f"path string, type_name string, inherit_parent boolean, policies {schemas.POLICIES}"
SUBSCRIPTIONS_EXPORT_SCHEMA = (
    f"path string, subscription_no int, subscription {schemas.SUBSCRIPTION}"
)


def classify_grants(items: DataFrame, target_roles: Sequence[str]) -> DataFrame:
    """Classify each grant on a non-inheriting item as ``applied`` or ``role_missing``."""
    return (
        explode_permissions(_filter_non_inheriting_items(items), "path", "type_name")
        .fillna({"group_user_name": ""})
        .distinct()
        .withColumn(
            "target_role", _map_to_target_role(F.col("role_name"), target_roles)
        )
        .withColumn("outcome", nvl2("target_role", lit("applied"), lit("role_missing")))
    )


def target_policies(items: DataFrame, target_roles: Sequence[str]) -> DataFrame:
    """Build the nested policies for the target server, dropping principals with no mapped roles."""

    def map_policy(policy: Column) -> Column:
        roles = transform(
            policy["roles"], lambda role: _map_to_target_role(role, target_roles)
        )
        return struct(
            null_to_empty(policy["group_user_name"]).alias("group_user_name"),
            array_distinct(array_compact(roles)).alias("roles"),
        )

    policies = F.filter(
        transform("policies", map_policy), lambda p: size(p["roles"]) > 0
    )
    return _filter_non_inheriting_items(items).select(
        "path", "type_name", policies.alias("policies")
    )


def _filter_non_inheriting_items(items: DataFrame) -> DataFrame:
    return items.where(~is_true("inherit_parent"))


def _map_to_target_role(role: Column, target_roles: Sequence[str]) -> Column:
    return value_for(
        lower(role), {name.lower(): name for name in target_roles}, "string"
    )


def plan_data_source_changes(
    definitions: DataFrame, target: DataFrame, replacements: Replacements
) -> DataFrame:
    """Rewrite each definition's connection string and assign a ``create`` or ``update`` action.

    Stored passwords cannot be exported, so data sources that use one are flagged.
    """
    new_connect_string = replace_in_order(F.col("connect_string"), replacements)
    existing_sources = target.select("path", lit("update").alias("action"))
    return (
        definitions.withColumn("connect_string", new_connect_string)
        .join(existing_sources, "path", "left")
        .select(
            "path",
            coalesce("action", lit("create")).alias("action"),
            *definitions.drop("path").columns,
            is_true(lower("credential_retrieval") == "store").alias("needs_password"),
        )
    )


def rewrite_recipients(settings: Column, replacements: Replacements) -> Column:
    """Rewrite recipient addresses case-insensitively, leaving other delivery settings unchanged."""

    def rewrite_setting(setting: Column) -> Column:
        value = replace_in_order(setting["value"], replacements, ignore_case=True)
        is_recipient = upper(setting["name"]).isin(*RECIPIENT_SETTINGS)
        return when(is_recipient, setting.withField("value", value)).otherwise(setting)

    return transform(settings, rewrite_setting)


def target_subscriptions(
    subscriptions: DataFrame, replacements: Replacements
) -> DataFrame:
    """Return the exported subscriptions with only their recipients rewritten."""
    settings = rewrite_recipients(F.col("subscription.parameter_values"), replacements)
    return subscriptions.withColumn(
        "subscription", F.col("subscription").withField("parameter_values", settings)
    )


def plan_setting_changes(
    subscriptions: DataFrame, replacements: Replacements
) -> DataFrame:
    """Return one row per delivery setting with its new value; an empty list gets ``entry_no`` 0."""
    settings = F.col("subscription.parameter_values")
    pairs = arrays_zip(
        settings.alias("old"), rewrite_recipients(settings, replacements).alias("new")
    )
    entries = subscriptions.select(
        "path",
        "subscription_no",
        "subscription.subscription_id",
        posexplode_outer(pairs).alias("index", "pair"),
    )
    return entries.select(
        "path",
        "subscription_no",
        coalesce(F.col("index") + 1, lit(0)).alias("entry_no"),
        "subscription_id",
        "pair.new.name",
        "pair.new.value",
        (~F.col("pair.new.value").eqNullSafe(F.col("pair.old.value"))).alias("changed"),
    )


def compare_inventories(source: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile two catalogs, returning item count mismatches and a totals row per inventory."""
    count_columns = inventory_count_columns()

    def select_counts(catalog: DataFrame, prefix: str) -> DataFrame:
        return catalog.select(
            "path",
            *(col.alias(f"{prefix}_{name}") for name, col in count_columns.items()),
        )

    items = (
        select_counts(source, "source")
        .join(select_counts(target, "target"), "path", "full")
        .fillna(0)
    )
    items = checkpoint_dataframe(items)
    sums = (zeroifnull(F.sum(name)).alias(name) for name in items.columns[1:])
    totals = items.agg(*sums).withColumns({"path": lit(""), "is_total": lit(True)})
    count_structs = (
        struct(
            lit(name).alias("inventory"),
            F.col(f"source_{name}").alias("source_count"),
            F.col(f"target_{name}").alias("target_count"),
        )
        for name in count_columns
    )
    counts_match = F.col("source_count") == F.col("target_count")
    return (
        items.withColumn("is_total", lit(False))
        .unionByName(totals)
        .select("is_total", "path", inline(array(*count_structs)))
        .select("inventory", "is_total", "path", "source_count", "target_count")
        .withColumn("matches", counts_match)
        .where(F.col("is_total") | ~counts_match)
    )

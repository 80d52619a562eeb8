"""Quarterly review of data access roles to identify unused and missing memberships."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, lower, when

from tenantlens.functions.times import quarter_bounds
from tenantlens.operators.joins import attach, lookup, union_all
from tenantlens.plans.directory.dimensions import get_accounts, get_role_members
from tenantlens.plans.sharing.consent import get_decisions_for_business_line
from tenantlens.plans.sharing.domains import Tables
from tenantlens.plans.sharing.roles import INSURANCE_USER, ROLES, WEALTH_ADVISOR, Role

# The business line to which a role's customers should have consented.
_BUSINESS_LINE_BY_ROLE = {
    INSURANCE_USER.name: "insurance",
    WEALTH_ADVISOR.name: "wealth",
}


def review_memberships(
    tables: Tables, directory: DataFrame, events: DataFrame, quarter: str
) -> DataFrame:
    """Return the first matching finding per user and role, for members and users with assigned customers."""
    start, end = quarter_bounds(quarter)
    quarter_events = events.where(
        (col("created_at") >= start) & (col("created_at") < end)
    )
    events_by_user = quarter_events.groupBy(lower("user_id").alias("user_email"))
    finding = (
        when(col("enabled").isNull(), "unknown_account")
        .when(~col("enabled"), "disabled")
        .when(~col("is_member"), "not_member")
        .when(col("customers") == 0, "no_customers")
        .when(col("accesses") == 0, "inactive")
        .otherwise("ok")
    )
    return (
        union_all(
            [
                _get_members_and_assignees(role, tables, get_role_members(directory))
                for role in ROLES
            ]
        )
        .join(events_by_user.agg(count("*").alias("accesses")), "user_email", "left")
        .join(get_accounts(directory), "user_email", "left")
        .fillna({"is_member": False, "accesses": 0})
        .withColumn("finding", finding)
        .drop("enabled")
    )


def _get_members_and_assignees(
    role: Role, tables: Tables, members: DataFrame
) -> DataFrame:
    role_members = members.where(col("role_name") == role.name).withColumn(
        "is_member", lit(True)
    )
    assignments = role.rule(tables)
    metrics = {"customers": count("*")}
    if business_line := _BUSINESS_LINE_BY_ROLE.get(role.name):
        decisions = get_decisions_for_business_line(
            tables["customer_consents"], business_line
        )
        assignments = lookup(
            assignments, decisions.select("customer_id", "consent"), "customer_id"
        )
        metrics["without_consent"] = expr("count_if(consent IS NOT TRUE)")
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if "user_email" in assignments.columns:
        user_counts = role_members.join(
            assignments.groupBy("user_email").agg(*agg_exprs), "user_email", "full"
        )
    else:
        user_counts = attach(role_members, assignments.agg(*agg_exprs), keys=[])
    return user_counts.withColumn("role_name", lit(role.name)).fillna(0)

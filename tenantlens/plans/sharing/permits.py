"""Storage permissions for direct access to table files, independent of row-level security."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tenantlens.functions.text import concat_sorted_distinct
from tenantlens.operators.joins import lookup
from tenantlens.plans.sharing.domains import DOMAINS, TABLE_NAMES

PERMITS_SCHEMA = "role_name string, table_name string, action string"

# Banking advisors can read both domains; insurance users can read only the insurance tables.
DEFAULT_PERMITS = (
    *(("BankingAdvisor", table, "Read") for table in TABLE_NAMES),
    *(("InsuranceUser", table, "Read") for table in DOMAINS["insurance"]),
)


def evaluate_permits(
    users: DataFrame,
    members: DataFrame,
    permissions: DataFrame,
    table_names: Sequence[str] = TABLE_NAMES,
    action: str = "Read",
) -> DataFrame:
    """For each user and table, check whether any of the user's roles allows the action. Deny by default."""
    requests = users.select(
        "user_email", explode(lit(list(table_names))).alias("table_name")
    )
    user_grants = (
        lookup(
            members, permissions.where(col("action") == action), "role_name", "inner"
        )
        .groupBy("user_email", "table_name")
        .agg(
            lit(True).alias("allowed"),
            concat_sorted_distinct("role_name").alias("via_roles"),
        )
    )
    decisions = requests.join(user_grants, ["user_email", "table_name"], "left")
    return decisions.fillna({"allowed": False, "via_roles": ""})

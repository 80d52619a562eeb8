"""Domain isolation checks and exposure analysis for candidate row-level security rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from tenantlens.operators.joins import union_all
from tenantlens.plans.sharing import rules
from tenantlens.plans.sharing.consent import get_decisions_for_business_line
from tenantlens.plans.sharing.domains import Tables
from tenantlens.plans.sharing.portfolios import insurance_per_customer
from tenantlens.plans.sharing.roles import BANKING_ADVISOR, grants
from tenantlens.sources.tables import literal_table

# Check name -> (customer predicate, status if any customer matches, status if none match).
CHECKS = {
    "advisor_overlap": ("first_advisor <> last_advisor", "FAIL", "PASS"),
    "advisor_coverage": ("NOT is_advised", "WARNING", "PASS"),
    "insurance_without_contract": ("is_mapped AND NOT has_contract", "FAIL", "PASS"),
    "hidden_from_insurance": ("NOT is_mapped", "INFO", "INFO"),
}


def run_isolation_checks(tables: Tables, members: DataFrame) -> DataFrame:
    """Return the customers flagged by each check, as ``check_name`` and ``customer_id``.

    All inputs are unioned into a single group-by, which is partially aggregated before the shuffle.
    """
    flag_sources = {
        "is_customer": tables["bank_customers"],
        "is_advised": grants(BANKING_ADVISOR, tables, members),
        "is_mapped": rules.mapped_pairs(tables, "insurance"),
        "has_contract": tables["insurance_contracts"],
    }
    flag_dfs = [
        df.select("customer_id", lit(1).alias(flag))
        for flag, df in flag_sources.items()
    ]
    advisor_dfs = [rules.own_customers(tables), rules.mapped_pairs(tables, "banking")]
    customers = (
        union_all(flag_dfs + advisor_dfs)
        .groupBy("customer_id")
        .agg(
            *((count(flag) > 0).alias(flag) for flag in flag_sources),
            F.min("user_email").alias("first_advisor"),
            F.max("user_email").alias("last_advisor"),
        )
        .where("is_customer")
    )
    check_exprs = [
        when(expr(condition), name) for name, (condition, _, _) in CHECKS.items()
    ]
    check_names = explode(array_compact(array(*check_exprs)))
    return customers.select(check_names.alias("check_name"), "customer_id")


def summarize_checks(findings: DataFrame) -> DataFrame:
    """Return one summary row per check, including checks with no findings."""
    checks = literal_table(
        findings.sparkSession,
        [(name, if_any, if_none) for name, (_, if_any, if_none) in CHECKS.items()],
        "check_name string, if_any string, if_none string",
    )
    finding_counts = findings.groupBy("check_name").agg(
        count("*").alias("customers"), F.min("customer_id").alias("first_customer")
    )
    return checks.join(finding_counts, "check_name", "left").select(
        "check_name",
        nvl2("customers", "if_any", "if_none").alias("status"),
        zeroifnull("customers").alias("customers"),
        "first_customer",
    )


def compare_insurer_rules(tables: Tables) -> DataFrame:
    """Count customers, contracts and claims, grouped by which of the four rules they satisfy."""
    flags = ["in_bridge", "consenting", "has_contract", "has_active_contract"]
    decisions = get_decisions_for_business_line(
        tables["customer_consents"], "insurance"
    ).select(
        "customer_id", lit(True).alias("in_bridge"), col("consent").alias("consenting")
    )
    insured = insurance_per_customer(tables).withColumns(
        {"has_contract": lit(True), "has_active_contract": col("active_contracts") > 0}
    )
    return (
        rules.all_customers(tables)
        .join(decisions, "customer_id", "left")
        .join(insured, "customer_id", "left")
        .fillna(False, flags)
        .groupBy(*flags)
        .agg(
            count("*").alias("customers"),
            zeroifnull(F.sum("contracts")).alias("contracts"),
            zeroifnull(F.sum("claims")).alias("claims"),
        )
        .withColumn("exposed_without_consent", col("in_bridge") & ~col("consenting"))
    )

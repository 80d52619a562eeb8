"""Aggregations over customer accounts, portfolios, contracts and claims.

Claims are pre-aggregated per contract and contracts per customer. This avoids join fan-out, which
would inflate amounts, and skew: even a customer with a third of all contracts is a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper, zeroifnull

from tenantlens.functions.display import euros
from tenantlens.operators.joins import lookup
from tenantlens.operators.measures import Measures, summarize, summarize_with_total
from tenantlens.plans.sharing.domains import Tables

# Evaluated over the output of ``insurance_per_customer``.
INSURANCE_MEASURES = Measures(
    active_contracts="coalesce(sum(active_contracts), 0)",
    total_premium="CAST(coalesce(sum(premium), 0) AS decimal(28,2))",
    open_claims="coalesce(sum(open_claims), 0)",
    claim_rate="coalesce(try_divide(sum(open_claims), sum(active_contracts)), 0)",
    customers_with_open_claim="count_if(open_claims > 0 AND customer_id IS NOT NULL)",
)

HOLDING_MEASURES = Measures(
    holdings="count(*)",
    balance_total="CAST(coalesce(sum(balance), 0) AS decimal(28,2))",
    unconverted="count_if(currency IS DISTINCT FROM 'EUR')",
    total_aum_eur="CAST(coalesce(sum(if(currency = 'EUR', balance, 0)), 0) AS decimal(28,2))",
)

_CONTRACT_COUNTS = {
    "contracts": "count(customer_id)",
    "active_contracts": "count_if(upper(status) = 'ACTIVE')",
}


def insurance_per_customer(tables: Tables) -> DataFrame:
    """Aggregate contracts, premium and claims for each ``customer_id`` in the contracts table.

    Claims with no matching contract are grouped into an extra row with a null ``customer_id``.
    """
    claim_counts = summarize(
        tables["insurance_claims"],
        ["contract_id"],
        {"claims": "count(*)", "open_claims": "count_if(upper(status) = 'OPEN')"},
    )
    measures = {
        **_CONTRACT_COUNTS,
        "premium": "sum(premium)",
        "claims": "coalesce(sum(claims), 0)",
        "open_claims": "coalesce(sum(open_claims), 0)",
    }
    contracts = tables["insurance_contracts"].join(claim_counts, "contract_id", "full")
    return summarize(contracts, ["customer_id"], measures)


def insurance_by_region_and_segment(tables: Tables) -> DataFrame:
    """Compute insurance measures by customer region and segment, with a grand total."""
    customers = tables["bank_customers"].select(
        "customer_id", "region", upper("segment").alias("segment")
    )
    group_cols = ["region", "segment"]
    enriched = (
        insurance_per_customer(tables)
        .join(customers, "customer_id", "left")
        .fillna("", group_cols)
    )
    return summarize_with_total(enriched, group_cols, INSURANCE_MEASURES)


def insurance_by_viewer(tables: Tables, access_pairs: DataFrame) -> DataFrame:
    """Compute insurance measures per user over the customers visible to that user."""
    visible_totals = lookup(access_pairs, insurance_per_customer(tables), "customer_id")
    return summarize(
        visible_totals, ["user_email"], {"customers": "count(*)", **INSURANCE_MEASURES}
    )


def with_insurance(tables: Tables, customers: DataFrame) -> DataFrame:
    """Add contract, claim and premium totals to ``customers``, dropping those without a contract."""
    total_premium = zeroifnull("premium").cast("decimal(28,2)").alias("total_premium")
    insured = customers.join(insurance_per_customer(tables), "customer_id")
    return insured.select(*customers.columns, "contracts", "claims", total_premium)


def build_customer_overview(tables: Tables, access_pairs: DataFrame) -> DataFrame:
    """Return account, contract and claim totals for each user-customer pair."""
    account_totals = summarize(
        _filter_holdings(tables, "banking"),
        ["customer_id"],
        HOLDING_MEASURES.pick(accounts="holdings", balance_total="balance_total"),
    )
    insurance_totals = insurance_per_customer(tables).select(
        "customer_id", "contracts", "claims"
    )
    customers = (
        tables["bank_customers"]
        .select("customer_id", "name", "region", "segment")
        .join(account_totals, "customer_id", "left")
        .join(insurance_totals, "customer_id", "left")
        .fillna(0)
    )
    return access_pairs.join(customers, "customer_id").select(
        "user_email", *customers.columns
    )


def get_visible_claims(tables: Tables, access_pairs: DataFrame) -> DataFrame:
    """Return the claims for each user-customer pair, joined through the customer's contracts."""
    contracts = tables["insurance_contracts"].select(
        "contract_id", "customer_id", "contract_type", "premium"
    )
    return (
        lookup(tables["insurance_claims"], contracts, "contract_id", "inner")
        .transform(lookup, access_pairs, "customer_id", "inner")
        .select(
            "user_email",
            "claim_id",
            "customer_id",
            "contract_id",
            "contract_type",
            "premium",
            "claim_date",
            "amount",
            col("status").alias("claim_status"),
        )
    )


def contracts_per_customer(tables: Tables, customers: DataFrame) -> DataFrame:
    """Count total and active contracts for ``customers``, dropping those without a contract."""
    counts = summarize(tables["insurance_contracts"], ["customer_id"], _CONTRACT_COUNTS)
    customer_details = tables["bank_customers"].select("customer_id", "name", "segment")
    return customer_details.join(customers, "customer_id", "left_semi").join(
        counts, "customer_id"
    )


def assets_under_management(tables: Tables, access_pairs: DataFrame) -> DataFrame:
    """Return portfolio counts and the total of EUR-denominated balances per user-customer pair."""
    measures = {
        **HOLDING_MEASURES.pick(portfolios="holdings"),
        **HOLDING_MEASURES.pick("unconverted", "total_aum_eur"),
    }
    assets = summarize(_filter_holdings(tables, "wealth"), ["customer_id"], measures)
    customer_assets = (
        tables["bank_customers"]
        .select("customer_id", "name")
        .join(assets, "customer_id")
    )
    return lookup(access_pairs, customer_assets, "customer_id", "inner").select(
        "user_email",
        *customer_assets.columns,
        euros("total_aum_eur").alias("aum_label")
    )


def _filter_holdings(tables: Tables, business_line: str) -> DataFrame:
    return tables["customer_holdings"].where(col("business_line") == business_line)

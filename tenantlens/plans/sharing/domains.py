"""Table definitions, foreign keys and shortcuts for the banking and insurance domains."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tenantlens.functions.text import is_non_empty
from tenantlens.operators.joins import lookup, union_all
from tenantlens.session import run_concurrently
from tenantlens.sources import schemas
from tenantlens.sources.catalog import Namespace
from tenantlens.sources.formats import read_csv
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import read_table

Tables = Mapping[str, DataFrame]

DOMAINS = {
    "banking": ("bank_customers", "customer_holdings", "customer_consents"),
    "insurance": ("customer_access", "insurance_contracts", "insurance_claims"),
}
TABLE_NAMES = (*DOMAINS["banking"], *DOMAINS["insurance"])

# Consumer domain -> source domains whose tables it reads in place, under the shortcut prefix.
SHORTCUTS = {"insurance": ("banking",)}
SHORTCUT_PREFIX = "sc_"

# Child table -> (parent table, join key).
FOREIGN_KEYS = {
    "customer_holdings": ("bank_customers", "customer_id"),
    "customer_consents": ("bank_customers", "customer_id"),
    "customer_access": ("bank_customers", "customer_id"),
    "insurance_contracts": ("bank_customers", "customer_id"),
    "insurance_claims": ("insurance_contracts", "contract_id"),
}

# The column summed as a control total when reconciling each table's load.
AMOUNT_COLUMNS = {
    "bank_customers": "monthly_income",
    "customer_holdings": "balance",
    "insurance_contracts": "premium",
    "insurance_claims": "amount",
}


def read_customer_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the six banking and insurance tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}


def with_customer_id(tables: Tables, table_name: str) -> DataFrame:
    """Return a table with ``customer_id``, resolving it through parent tables if needed."""
    if "customer_id" in tables[table_name].columns:
        return tables[table_name]
    parent, join_key = FOREIGN_KEYS[table_name]
    parent_keys = with_customer_id(tables, parent).select(join_key, "customer_id")
    return lookup(tables[table_name], parent_keys, join_key, "inner")


def load_domains(inbox: str, out: OutputFolder) -> Tables:
    """Overwrite each table in its domain folder with the data from ``<inbox>/<table>.csv``."""
    load_tasks = {
        name: partial(
            out.subfolder(domain).write_table,
            name,
            read_csv(out.spark, f"{inbox}/{name}.csv", schemas.TABLES[name]),
        )
        for domain, names in DOMAINS.items()
        for name in names
    }
    return run_concurrently(out.spark, load_tasks)


def publish_domains(out: OutputFolder) -> None:
    """Publish a namespace per domain with its own tables and shortcuts to shared tables.

    Shortcuts reference the source table without copying data, so they reflect later loads.
    """
    namespaces = {
        domain: Namespace(out.subfolder(domain), domain) for domain in DOMAINS
    }
    for namespace in namespaces.values():
        namespace.publish_all()
    for consumer, sources in SHORTCUTS.items():
        for source in sources:
            for name in DOMAINS[source]:
                namespaces[consumer].link(SHORTCUT_PREFIX + name, f"{source}.{name}")


def reconcile(tables: Tables) -> DataFrame:
    """Return the row count, orphan row count and total amount for each table."""
    return union_all([_reconcile_table(tables, name) for name in TABLE_NAMES])


def _reconcile_table(tables: Tables, name: str) -> DataFrame:
    amount = col(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else lit(0)
    agg_exprs = [count("*").alias("rows"), F.sum(amount).alias("amount")]
    if name in FOREIGN_KEYS:
        parent, key = FOREIGN_KEYS[name]
        parent_keys = (
            tables[parent]
            .where(is_non_empty(key))
            .select(key, lit(True).alias("found"))
        )
        subtotals = (
            tables[name]
            .groupBy(key)
            .agg(*agg_exprs)
            .join(parent_keys.distinct(), key, "left")
        )
    else:
        subtotals = tables[name].agg(*agg_exprs, lit(True).alias("found"))
    total = zeroifnull(F.sum("amount")) if name in AMOUNT_COLUMNS else lit(None)
    return subtotals.agg(
        lit(name).alias("table_name"),
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum(when(col("found").isNull(), col("rows")))).alias(
            "orphan_rows"
        ),
        total.cast("decimal(28,2)").alias("amount_total"),
    )

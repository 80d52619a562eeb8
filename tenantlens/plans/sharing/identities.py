"""Resolve email aliases to sign-in addresses, since row-level security rules do not match aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower

from tenantlens.functions.text import is_non_empty
from tenantlens.operators.joins import lookup

# Table name -> user email column.
ADDRESS_COLUMNS = {"bank_customers": "advisor_email", "customer_access": "user_email"}


def build_alias_map(directory: DataFrame) -> DataFrame:
    """Map each email ``alias`` to its ``sign_in`` address, lowercased, skipping ambiguous and self-mappings."""
    sign_in = lower("user_principal_name")
    return (
        directory.where(is_non_empty("mail") & is_non_empty("user_principal_name"))
        .groupBy(lower("mail").alias("alias"))
        .agg(F.min(sign_in).alias("sign_in"), F.max(sign_in).alias("other"))
        .where("sign_in = other AND sign_in <> alias")
        .drop("other")
    )


def remap_addresses(df: DataFrame, address_col: str, aliases: DataFrame) -> DataFrame:
    """Add ``old_address``, ``new_address`` and ``remapped``. Aliases are not resolved transitively."""
    return lookup(df.withColumn("alias", lower(address_col)), aliases, "alias").select(
        *df.columns,
        col(address_col).alias("old_address"),
        coalesce("sign_in", address_col).alias("new_address"),
        col("sign_in").isNotNull().alias("remapped"),
    )

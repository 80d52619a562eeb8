"""Customer consent for data sharing. A customer's latest decision supersedes earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from tenantlens.operators.ranking import get_first_per_key


def get_latest_decisions(consents: DataFrame) -> DataFrame:
    """Return the latest consent decision per customer and business line, regardless of input order.

    Null timestamps are treated as oldest. Ties are broken by the highest ``bridge_id``.
    """
    latest_first = [desc_nulls_last("consent_at"), desc("bridge_id")]
    return get_first_per_key(consents, ["customer_id", "business_line"], latest_first)


def get_decisions_for_business_line(
    consents: DataFrame, business_line: str
) -> DataFrame:
    """Return each customer's latest consent decision for the given business line."""
    return get_latest_decisions(consents.where(col("business_line") == business_line))

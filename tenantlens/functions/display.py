"""Display formatting. Apply as a final step; the results are not meant for further computation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, format_number, lit, when

from tenantlens.functions.text import ColumnOrName, as_column

# Monthly income brackets as (exclusive upper bound in euros, label).
INCOME_BRACKETS = (
    (2000, "< 2K€"),
    (4000, "2K - 4K€"),
    (7000, "4K - 7K€"),
    (10000, "7K - 10K€"),
)
TOP_INCOME_BRACKET = "> 10K€"


def income_bracket(
    income: ColumnOrName, if_unknown: str | None = INCOME_BRACKETS[0][1]
) -> Column:
    """Map an exact income to its bracket label. Null defaults to the lowest bracket."""
    income = as_column(income)
    case_expr = when(income.isNull(), if_unknown)
    for upper_bound, label in INCOME_BRACKETS:
        case_expr = case_expr.when(income < upper_bound, label)
    return case_expr.otherwise(TOP_INCOME_BRACKET)


def whole_number(value: ColumnOrName) -> Column:
    """Format ``1234567.5`` as ``1,234,568``, rounding half to even."""
    return format_number(bround(value, 0), 0)


def euros(amount: ColumnOrName) -> Column:
    """Format ``1234567.5`` as ``1,234,568 €``."""
    return concat(whole_number(amount), lit(" €"))


def percentage(share: ColumnOrName, signed: bool = False) -> Column:
    """Format ``0.125`` as ``12.50%``, or as ``+12.50%`` if ``signed`` (useful for deltas)."""
    percent = F.round(as_column(share) * 100, 2)
    sign = when(lit(signed) & (percent > 0), "+").otherwise("")
    return concat(sign, percent.cast("decimal(38,2)").cast("string"), lit("%"))

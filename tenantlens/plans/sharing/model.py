"""Customer semantic model for reporting: tables, relationships and slicer cross-filtering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_format, explode, lit

from tenantlens.functions.text import normalize_case
from tenantlens.operators.joins import union_all
from tenantlens.operators.relationships import (
    INACTIVE,
    ONE_WAY,
    TWO_WAY,
    SumMetric,
    SumMetrics,
    RelatedTables,
    Relationship,
)
from tenantlens.plans.sharing.domains import Tables
from tenantlens.plans.sharing.views import SecuredView

# Model table -> source domain table that the viewer needs read access to.
_SOURCE_TABLES = {
    "customers": "bank_customers",
    "accounts": "customer_holdings",
    "bridge": "customer_consents",
    "mappings": "customer_access",
    "contracts": "insurance_contracts",
    "claims": "insurance_claims",
    "calendar": "insurance_contracts",
}
_CHILD_TABLES = ("accounts", "bridge", "mappings", "contracts")

RELATIONSHIPS = {
    **{
        f"customers_{child}": Relationship("customers", child, "customer_id")
        for child in _CHILD_TABLES
    },
    "contracts_claims": Relationship("contracts", "claims", "contract_id"),
    "bridge_contracts": Relationship(
        "bridge", "contracts", "customer_id", flow=INACTIVE, many_to_many=True
    ),
    "calendar_starts": Relationship("calendar", "contracts", "date", "start_date"),
    "calendar_ends": Relationship(
        "calendar", "contracts", "date", "end_date", INACTIVE
    ),
    "calendar_claims": Relationship(
        "calendar", "claims", "date", "claim_date", INACTIVE
    ),
}

# Deployed or documented model variants, as overrides of the filter directions above.
VARIANTS = {
    "one_way": {},
    "two_way": {f"customers_{child}": TWO_WAY for child in _CHILD_TABLES},
    "via_bridge": {"bridge_contracts": ONE_WAY},
}

# Filter direction overrides for using the calendar as a role-playing date dimension.
DATE_ROLES = {
    "start": {},
    "end": {"calendar_ends": ONE_WAY},
    "claim": {
        "calendar_claims": ONE_WAY,
        "calendar_starts": INACTIVE,
        "contracts_claims": TWO_WAY,
    },
}

# Slicer column -> model table, for the standard report page.
SLICERS = {
    "segment": "customers",
    "product_type": "accounts",
    "sharing_scope": "bridge",
    "user_email": "mappings",
    "contract_type": "contracts",
    "claim_type": "claims",
}

METRICS = {
    **{table: SumMetric(table) for table in SLICERS.values()},
    "total_premium": SumMetric("contracts", "premium"),
}


@dataclass(frozen=True)
class Selection:
    """A request's slicer filters and the relationship overrides that control their propagation.

    Attributes:
        slicers: Values to keep per ``table.column``. Case-insensitive, with null treated as empty.
        relationships: ``one_way``, ``two_way`` or ``inactive`` for any of ``RELATIONSHIPS``.
    """

    slicers: Mapping[str, Sequence[str]] = field(default_factory=dict)
    relationships: Mapping[str, str] = field(default_factory=dict)

    def applied_to(self, model: RelatedTables) -> RelatedTables:
        """Return the model filtered by this selection."""
        conditions_by_table: dict[str, list[Column]] = {}
        for name, values in self.slicers.items():
            table, _, column = name.partition(".")
            selected_values = [normalize_case(lit(value)) for value in values]
            conditions_by_table.setdefault(table, []).append(
                normalize_case(column).isin(selected_values)
            )
        filters = {
            table: reduce(and_, conditions)
            for table, conditions in conditions_by_table.items()
        }
        return model.using(self.relationships).under(filters)


def build_customer_model(tables: Tables) -> RelatedTables:
    """Build the customer model from the banking and insurance tables."""
    return RelatedTables(
        {
            "customers": tables["bank_customers"],
            "accounts": tables["customer_holdings"].where("business_line = 'banking'"),
            "bridge": tables["customer_consents"].where("business_line = 'insurance'"),
            "mappings": tables["customer_access"],
            "contracts": tables["insurance_contracts"],
            "claims": tables["insurance_claims"],
            "calendar": _build_calendar(tables),
        },
        RELATIONSHIPS,
    )


def compute_metrics(
    model: RelatedTables, by: str | None = None, metrics: SumMetrics = METRICS
) -> DataFrame:
    """Compute table row counts and total premium, optionally grouped by a ``table.column``."""
    if by is None:
        return _cast_premium_to_decimal(model.totals(metrics))
    table, _, column = by.partition(".")
    breakdown = model.breakdown(metrics, table, {column: normalize_case(column)})
    return _cast_premium_to_decimal(model.completed([breakdown], metrics))


def compute_viewer_metrics(
    view: SecuredView, selection: Selection, by: str | None = None
) -> DataFrame:
    """Run ``compute_metrics`` on the selected rows visible to a viewer, omitting restricted metrics.

    Row-level security is applied first, using its own join keys, so relationship overrides cannot
    expose additional rows. Slicing or grouping on a restricted table or column is rejected because
    the resulting counts would leak its values.
    """
    for name in [*selection.slicers, *([by] if by else [])]:
        table, _, column = name.partition(".")
        view.require(
            _SOURCE_TABLES.get(table, table), *([] if table == "calendar" else [column])
        )
    secured_tables = {
        name: view.table(name) if view.may_read(name) else df.limit(0)
        for name, df in view.tables.items()
    }
    metrics = {
        name: metric
        for name, metric in METRICS.items()
        if view.may_read(_SOURCE_TABLES[metric.table])
    }
    if not view.may_read("insurance_contracts", "premium"):
        metrics.pop("total_premium", None)
    return compute_metrics(
        selection.applied_to(build_customer_model(secured_tables)), by, metrics
    )


def compute_slicer_metrics(model: RelatedTables) -> DataFrame:
    """Compute metrics for every value of each standard slicer, under each model variant."""
    breakdowns = [
        model.using(overrides)
        .breakdown(METRICS, table, {"slicer_value": normalize_case(column)})
        .select(lit(variant).alias("relationships"), lit(column).alias("slicer"), "*")
        for variant, overrides in VARIANTS.items()
        for column, table in SLICERS.items()
    ]
    return _cast_premium_to_decimal(model.completed(breakdowns, METRICS))


def compute_monthly_metrics(
    model: RelatedTables, date_roles: Sequence[str]
) -> DataFrame:
    """Compute monthly contract, claim and premium totals for each requested date role."""
    if not date_roles or set(date_roles) - set(DATE_ROLES):
        raise ValueError(
            f"Choose date roles from {list(DATE_ROLES)}, got {list(date_roles)}."
        )
    metrics = {name: METRICS[name] for name in ("contracts", "claims", "total_premium")}
    breakdowns = [
        model.using(DATE_ROLES[role])
        .breakdown(metrics, "calendar", {"month": col("month")})
        .select(lit(role).alias("date_role"), "*")
        for role in date_roles
    ]
    return _cast_premium_to_decimal(union_all(breakdowns))


def _build_calendar(tables: Tables) -> DataFrame:
    """Build a date dimension with month and year from contract start, contract end and claim dates."""
    contract_dates = tables["insurance_contracts"].select(
        explode(array("start_date", "end_date"))
    )
    dates = contract_dates.union(tables["insurance_claims"].select("claim_date")).toDF(
        "date"
    )
    period_cols = {
        "month": date_format("date", "yyyy-MM"),
        "year": date_format("date", "yyyy"),
    }
    return dates.dropna().distinct().withColumns(period_cols)


def _cast_premium_to_decimal(df: DataFrame) -> DataFrame:
    if "total_premium" not in df.columns:
        return df
    return df.withColumn("total_premium", col("total_premium").cast("decimal(28,2)"))

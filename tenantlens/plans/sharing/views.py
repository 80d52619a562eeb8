"""Row- and column-level security for users and partners. Views filter data without copying it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, upper, when

from tenantlens.functions.display import income_bracket
from tenantlens.plans.sharing import rules
from tenantlens.plans.sharing.consent import get_decisions_for_business_line
from tenantlens.plans.sharing.domains import FOREIGN_KEYS, Tables
from tenantlens.plans.sharing.roles import INSURANCE_USER, PRIVATE_COLUMNS, ROLES, Role

# Access rules available for the insurer's viewer role. None of them depends on the user.
VIEWER_RULES = {
    "any_contract": rules.contract_holders(),
    "active_contract": rules.contract_holders(active_only=True),
    "bridge_contract": rules.both(
        rules.contract_holders(),
        rules.bridged_customers("insurance", require_consent=False),
    ),
}


class AccessDenied(PermissionError):
    """Raised when none of the viewer's roles may read the requested table or column."""


@dataclass(frozen=True)
class SecuredView:
    """The union of the rows visible to ``roles``. A viewer without roles sees no rows."""

    tables: Tables
    roles: Sequence[Role]
    user_email: str = ""

    @classmethod
    def for_user(
        cls,
        tables: Tables,
        members: DataFrame,
        user_email: str,
        roles: Sequence[Role] = ROLES,
    ) -> "SecuredView":
        """Build a user's view from the ``roles`` assigned to them in the membership table."""
        user_email = user_email.lower()
        user_memberships = members.where(
            (col("user_email") == user_email)
            & col("role_name").isin([r.name for r in roles])
        )
        role_names = user_memberships.agg(collect_set("role_name")).first()[0]
        return cls(
            tables, [role for role in roles if role.name in role_names], user_email
        )

    def require(self, name: str, *columns: str) -> None:
        """Raise ``AccessDenied`` if the table or a column is unknown or no role may read it."""
        if name not in self.tables or not self.may_read(name):
            raise AccessDenied(f"Access to {name} is denied.")
        available = self.tables[name].columns
        if denied := [
            c for c in columns if c not in available or not self.may_read(name, c)
        ]:
            raise AccessDenied(f"Access to {name}({', '.join(denied)}) is denied.")

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return a table's visible rows, with the given columns or all readable ones by default.

        A value is masked to null if every role that grants its row hides its column, so holding
        two roles never exposes one role's columns on the other role's rows.
        """
        self.require(name, *columns)
        readers = [role for role in self.roles if role.may_read(name)]
        flags = {
            f"_{i}": self._row_condition(role, name) for i, role in enumerate(readers)
        }

        def is_visible(*column: str) -> Column:
            grants = (
                col(f) for f, role in zip(flags, readers) if role.may_read(name, column)
            )
            return reduce(or_, grants, lit(False))

        def mask_column(column: str) -> Column:
            if all(role.may_read(name, [column]) for role in readers):
                return col(column)
            return when(is_visible(column), col(column)).alias(column)

        selected = columns or [
            c for c in self.tables[name].columns if self.may_read(name, c)
        ]
        visible_rows = self.tables[name].withColumns(flags).where(is_visible())
        # Without the alias, Spark would let a downstream filter or sort resolve hidden columns.
        return visible_rows.select(*map(mask_column, selected)).alias(name)

    def may_read(self, name: str, *columns: str) -> bool:
        """Check read access. A viewer without roles is always allowed, since they get no rows."""
        return not self.roles or any(
            role.may_read(name, columns) for role in self.roles
        )

    def _row_condition(self, role: Role, name: str) -> Column:
        row_filter = expr(role.row_filters.get(name, "true"))
        if name in FOREIGN_KEYS:
            parent, key = FOREIGN_KEYS[name]
            allowed_keys = self.tables[parent].where(self._row_condition(role, parent))
        else:
            key = "customer_id"
            allowed_keys = role.rule(self.tables)
            if "user_email" in allowed_keys.columns:
                allowed_keys = allowed_keys.where(col("user_email") == self.user_email)
        return row_filter & col(key).isin(allowed_keys.select(key))


def build_viewer_role_view(tables: Tables, rule_name: str) -> SecuredView:
    """Build the view for the insurer's viewer role using one of the ``VIEWER_RULES``."""
    if rule_name not in VIEWER_RULES:
        raise ValueError(
            f"Unknown rule {rule_name!r}; choose from {list(VIEWER_RULES)}."
        )
    return SecuredView(tables, [replace(INSURANCE_USER, rule=VIEWER_RULES[rule_name])])


def build_insurer_view(tables: Tables) -> SecuredView:
    """Build the insurer's view of consenting bank customers, excluding private columns."""
    return _build_partner_view(_get_consenting_customers(tables, "insurance"))


def build_wealth_view(tables: Tables) -> SecuredView:
    """Build the wealth management view of consenting premium customers, with income brackets."""
    customers = (
        _get_consenting_customers(tables, "wealth")
        .where(upper("segment") == "PREMIUM")
        .withColumnRenamed("sharing_scope", "tier")
        .withColumn("income_bracket", income_bracket("monthly_income"))
    )
    return _build_partner_view(customers)


def _get_consenting_customers(tables: Tables, business_line: str) -> DataFrame:
    consents = get_decisions_for_business_line(
        tables["customer_consents"], business_line
    ).where("consent")
    consent_terms = consents.select("customer_id", "sharing_scope", "consent_at")
    return tables["bank_customers"].join(consent_terms, "customer_id")


def _build_partner_view(customers: DataFrame) -> SecuredView:
    """Build a partner-wide view of all published customers, with private columns hidden."""
    role = Role(
        "Partner",
        rules.all_customers,
        hidden_columns={"bank_customers": PRIVATE_COLUMNS},
    )
    return SecuredView({"bank_customers": customers}, [role])

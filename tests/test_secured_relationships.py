from datetime import date
from decimal import Decimal

import pytest

from tenantlens.operators.relationships import INACTIVE
from tenantlens.plans.sharing import jobs
from tenantlens.plans.sharing.model import RELATIONSHIPS, VARIANTS, Selection
from tenantlens.plans.sharing.views import AccessDenied
from tests import builders


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    def make_rows(columns, *values):
        return [dict(zip(columns.split(), row)) for row in values]

    data_dir = builders.write_tables(
        tmp_path_factory.mktemp("bank"),
        directory_objects=make_rows(
            "id object_type account_enabled user_principal_name roles",
            ("a", "user", True, "ann@x", ["BankingAdvisor"]),
            ("i", "user", True, "ida@x", ["InsuranceUser"]),
            ("w", "user", True, "wes@x", ["WealthAdvisor"]),
        ),
        bank_customers=make_rows(
            "customer_id advisor_email", ("1", "ann@x"), ("2", "ann@x"), ("3", "")
        ),
        customer_holdings=make_rows(
            "customer_id business_line", ("1", "banking"), ("3", "banking")
        ),
        customer_consents=make_rows(
            "customer_id business_line consent", ("3", "insurance", True)
        ),
        customer_access=make_rows(
            "user_email customer_id business_line",
            ("ida@x", "3", "insurance"),
            ("wes@x", "1", "wealth"),
        ),
        insurance_contracts=make_rows(
            "contract_id customer_id contract_type premium start_date",
            ("a", "1", "AUTO", Decimal(100), date(2025, 5, 1)),
            ("b", "3", "AUTO", Decimal(20), date(2026, 1, 1)),
        ),
        insurance_claims=make_rows("contract_id", ("a",), ("a",), ("b",)),
    )

    def query_as_user(user, slicers=None, flows=None, by=None):
        selection = Selection(slicers or {}, flows or {})
        result_df = jobs.customer_model_as_user(spark, data_dir, user, selection, by)
        return [row.asDict() for row in result_df.collect()]

    return query_as_user


@pytest.mark.parametrize(
    "flows, customers",
    [({}, 2), (VARIANTS["two_way"], 1), (dict.fromkeys(RELATIONSHIPS, INACTIVE), 2)],
    ids=["one way", "two way", "all switched off"],
)
def test_relationship_overrides_cannot_bypass_row_level_security(ask, flows, customers):
    assert ask("ann@x", {"contracts.contract_type": ["auto"]}, flows) == [
        {
            "customers": customers,
            "accounts": 1,
            "bridge": 0,
            "contracts": 1,
            "claims": 2,
        }
    ]


def test_groups_and_measures_are_restricted_by_role(ask):
    counts = dict.fromkeys(["customers", "bridge", "contracts", "claims"], 1)
    assert ask("ida@x", by="calendar.year") == [
        {"year": "2026", **counts, "total_premium": 20}
    ]
    assert ask("wes@x") == [{"customers": 1, "accounts": 0, "bridge": 0}]
    assert set(ask("stranger@x")[0].values()) == {0}


@pytest.mark.parametrize(
    "user, column",
    [
        ("ann@x", "contracts.premium"),
        ("ida@x", "accounts.currency"),
        ("wes@x", "calendar.year"),
    ],
)
def test_filtering_or_grouping_by_hidden_column_is_denied(ask, user, column):
    with pytest.raises(AccessDenied):
        ask(user, {column: ["1"]}, VARIANTS["two_way"])
    with pytest.raises(AccessDenied):
        ask(user, by=column)

import pytest

from tenantlens.plans.sharing import jobs
from tenantlens.plans.sharing.history import ConsentHistory
from tenantlens.sources.schemas import CUSTOMER_CONSENTS
from tests.builders import utc_timestamp
from tests.comparison import assert_rows


def month_start(month):
    return month and utc_timestamp(f"2026-{month:02}-01")


def make_consent_row(bridge_id, month, consent, scope="FULL", customer="c"):
    return bridge_id, customer, "insurance", consent, month_start(month), scope


def test_late_arriving_decisions_split_and_merge_consent_versions(
    spark, frame, out, monkeypatch
):
    def apply_decisions(*decisions):
        ConsentHistory(out).add(frame(CUSTOMER_CONSENTS, list(decisions)))
        versions_df = ConsentHistory(out).versions().where("customer_id = 'c'")
        return versions_df.drop("customer_id", "business_line")

    undated_version = (1, False, None, "1", None, month_start(1), False, 1)
    first_batch = [
        make_consent_row("1", None, None),
        make_consent_row("2", 1, True),
        make_consent_row("3", 5, True),
    ]
    assert_rows(
        apply_decisions(*first_batch, make_consent_row("4", 2, True, customer="other")),
        undated_version,
        (2, True, "FULL", "2", month_start(1), None, True, 2),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ConsentHistory, "_changes", lambda *_: 1 / 0)
        apply_decisions(make_consent_row("5", 3, False))
    assert_rows(
        apply_decisions(*first_batch),
        undated_version,
        (2, True, "FULL", "2", month_start(1), month_start(3), False, 1),
        (3, False, None, "5", month_start(3), month_start(5), False, 1),
        (4, True, "FULL", "3", month_start(5), None, True, 1),
    )
    assert ConsentHistory(out).table.read().where("revision = 2").count() == 3

    for _ in range(2):
        merged_df = apply_decisions(make_consent_row("6", 3, True))
        assert_rows(
            merged_df,
            undated_version,
            (2, True, "FULL", "2", month_start(1), None, True, 3),
        )
    assert ConsentHistory(out).revision == 3

    def get_consents_as_of(as_of, revision=None):
        return jobs.consents_at(spark, out.path, as_of, revision).select(
            "customer_id", "shared"
        )

    assert_rows(get_consents_as_of(utc_timestamp("2020-01-01")), ("c", False))
    assert_rows(get_consents_as_of(month_start(3)), ("c", True), ("other", True))
    assert_rows(
        get_consents_as_of(month_start(3), revision=2), ("c", False), ("other", True)
    )

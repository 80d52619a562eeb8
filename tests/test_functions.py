from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from functools import partial
from urllib.parse import quote

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tenantlens.functions import display, endpoints, operations, text, times, urls
from tests.awkward import GUID
from tests.builders import utc_timestamp
from tests.comparison import collect_sorted_rows

API_BASE_URL = "https://graph.example/v1.0"


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = frame(f"x {input_type}", [(value,) for value in cases])
        assert (
            dict(
                collect_sorted_rows(
                    input_df.select("x", column_fn(col("x")).alias("y"))
                )
            )
            == cases
        )

    return assert_cases


def test_endpoint_normalizes_request_uris(check):
    cases = {
        f"{API_BASE_URL}/users/{GUID}/messages?$top=9": "/users/{id}/messages",
        f"{API_BASE_URL.upper()}/Users///": "/Users",
        f"{API_BASE_URL}/reports/usage(period='D7')": "/reports/usage",
        "https://graph.example/beta/me": "https://graph.example/beta/me",
        f"{API_BASE_URL}/me?a=\n/b": "/me",
        f"{API_BASE_URL}/": "",
        "": None,
        None: None,
    }
    check(endpoints.endpoint, cases)


def test_call_and_reporting_categories_differ_in_case_sensitivity_and_coverage(check):
    paths = ["/users/{id}/messages", "/USERS", "/sites/root", "/me?x=/drive", "", None]
    call_categories = ["Identity", "Other", "Files", "Files", "Unknown", "Unknown"]
    reporting_categories = ["Identity", "Identity", "Other", "Files", "Other", "Other"]
    check(endpoints.call_category, dict(zip(paths, call_categories)))
    check(endpoints.reporting_category, dict(zip(paths, reporting_categories)))


def test_sensitive_area_ignores_query_string(check):
    cases = {
        "/security/AUDITLOGS": "/auditLogs",
        "/me?next=/security": None,
        None: None,
    }
    check(endpoints.sensitive_area, cases)


def test_operation_category_uses_first_matching_keyword_rule(check):
    cases = {
        "ExportRefreshView": "Refresh",
        "GetView": "Consultation",
        "GetDatasets": "API Read",
        "DeleteReport": "API Write",
        "viewreport": "Autre",
        None: "Autre",
    }
    check(operations.operation_category, cases)


def test_user_type_follows_the_naming_convention(check):
    cases = {"SP-load@x": "ServicePrincipal", "wasp-@x": "Regular", None: "Regular"}
    check(operations.user_type_from_name, cases)


def test_timestamp_parsing_requires_strict_format_and_valid_values(check):
    leap_day = "2024-02-29T23:59:59"
    valid_cases = dict.fromkeys([leap_day, f"{leap_day}Z"], utc_timestamp(leap_day))
    invalid_inputs = [
        "2026-02-29T00:00:00",
        "2026-01-01T24:00:00",
        "2026-01-01T00:00:60",
        "2026-01-01 00:00:00",
        "2026-01-01T00:00:00+01:00",
        "2026-01-01T00:00:00\n",
        "0000-01-01T00:00:00",
        None,
    ]
    check(times.readable_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_calendar_helpers(check):
    sunday = date(2026, 1, 4)
    monday = date(2026, 1, 5)
    check(times.week_start, {sunday: date(2025, 12, 29), monday: monday}, "date")
    check(
        partial(times.day_name, language="fr"), {sunday: "dimanche", None: None}, "date"
    )


def test_dates_and_datetimes_are_converted_to_utc():
    midnight = datetime(2026, 4, 1, tzinfo=UTC)
    offset_time = datetime(2026, 4, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert {
        times.utc(date(2026, 4, 1)),
        times.utc(utc_timestamp("2026-04-01")),
        times.utc(offset_time),
    } == {midnight}


def test_replacements_are_literal_and_applied_sequentially(check):
    replacements = [("a.b", "$1\\c"), ("\\C", "é"), ("É ", "-")]
    cases = {"A.B axb": "$1-axb", None: None}
    check(
        partial(text.replace_in_order, replacements=replacements, ignore_case=True),
        cases,
    )
    check(
        partial(text.replace_in_order, replacements=replacements),
        {"A.B a.b": "A.B $1\\c"},
    )


def test_number_parsing_rejects_decimal_commas_and_non_numeric_text(check):
    cases = {"1.5": 1.5, "-2E3": -2000.0, "1,5": None, "NaN": None, "true": None}
    check(partial(text.decimal_number, number_type="double"), cases)


def test_lookup_in_empty_mapping_returns_null(check):
    check(
        partial(text.value_for, values={}, value_type="bigint"), {"a": None, None: None}
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(texts=st.lists(st.text(), min_size=30))
def test_url_encoding_matches_urllib(check, texts):
    texts = [*texts, "".join(map(chr, range(128))), "%2F%25+ %"]
    check(urls.escape_value, {value: quote(value, safe="") for value in texts})
    check(
        urls.escape_path,
        {value: quote(value, safe=":/?#[]@!$&'()*+,;=") for value in texts},
    )


def test_render_parameters_are_split_on_first_equals_sign(check):
    check(
        urls.query_arguments, {"a=1;a=x=y z;=v;n=;bare": "&a=1&a=x%3Dy%20z", None: ""}
    )


def test_currency_and_percentage_formatting(check):
    amounts = {
        "1234567.50": "1,234,568 €",
        "2.50": "2 €",
        "-0.40": "0 €",
        "-1999.50": "-2,000 €",
    }
    check(
        display.euros,
        {Decimal(amount): label for amount, label in amounts.items()},
        "decimal(12,2)",
    )
    changes = {0.125: "+12.50%", -0.5: "-50.00%", 0.0: "0.00%", None: None}
    check(partial(display.percentage, signed=True), changes, "double")


def test_income_brackets(check):
    check(
        display.income_bracket,
        {None: "< 2K€", 2000: "2K - 4K€", 10000: "> 10K€"},
        "int",
    )
    check(
        partial(display.income_bracket, if_unknown=None),
        {None: None, 9999: "7K - 10K€"},
        "int",
    )

"""Job entry points for the customer domains and their access controls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenantlens.defaults import QUARTER
from tenantlens.operators.incremental import split_loads_by_key
from tenantlens.operators.joins import union_all
from tenantlens.plans.activity.events import read_events
from tenantlens.plans.directory import dimensions
from tenantlens.plans.sharing import (
    domains,
    identities,
    isolation,
    membership,
    model,
    permits,
    portfolios,
    rules,
    secured,
)
from tenantlens.plans.sharing.domains import read_customer_tables
from tenantlens.plans.sharing.history import ConsentHistory
from tenantlens.plans.sharing.roles import (
    BANKING_ADVISOR,
    INSURANCE_USER,
    access_matrix,
    grants,
    viewers_by_role,
)
from tenantlens.plans.sharing.views import (
    VIEWER_RULES,
    SecuredView,
    build_insurer_view,
    build_viewer_role_view,
    build_wealth_view,
)
from tenantlens.sources.formats import read_csv
from tenantlens.sources.outputs import OutputFolder
from tenantlens.sources.tables import literal_table, read_table


def domain_tables_load(
    spark: SparkSession, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Load ``<inbox>/<table>.csv`` into the two domains and reconcile the loaded tables.

    Any session can then query ``banking.<table>`` and ``insurance.<table>``. The banking tables are
    also available as ``insurance.sc_<table>``.
    """
    out = OutputFolder(spark, out_dir)
    tables = domains.load_domains(inbox, out)
    domains.publish_domains(out)
    return domains.reconcile(tables)


def identity_remap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer and security mapping tables with aliases replaced by sign-in addresses.

    Return the old and new address for every row of both tables.
    """
    aliases = identities.build_alias_map(
        read_table(spark, data_dir, "directory_objects")
    )
    out = OutputFolder(spark, out_dir)
    audit_dfs = []
    for name, address_col in identities.ADDRESS_COLUMNS.items():
        df = read_table(spark, data_dir, name)
        remapped = identities.remap_addresses(df, address_col, aliases)
        out.write_table(
            name,
            remapped.withColumn(address_col, col("new_address")).select(df.columns),
        )
        audit_dfs.append(remapped.withColumn("table_name", lit(name)))
    return union_all(audit_dfs).select(
        "table_name", "customer_id", "old_address", "new_address", "remapped"
    )


def view_as_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, holdings, contracts and claims visible to each user."""
    return secured.rows_by_user(
        read_customer_tables(spark, data_dir), _read_role_members(spark, data_dir)
    )


def table_as_user(
    spark: SparkSession,
    data_dir: str,
    user_email: str,
    table: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return a table as one user sees it, to verify a role or answer an access request."""
    tables = read_customer_tables(spark, data_dir)
    view = SecuredView.for_user(tables, _read_role_members(spark, data_dir), user_email)
    return view.table(table, *columns)


def view_as_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers visible to the insurer's viewer role per rule, with insurance totals."""
    tables = read_customer_tables(spark, data_dir)
    customers_by_rule = {
        name: build_viewer_role_view(tables, name).table("bank_customers")
        for name in VIEWER_RULES
    }
    labelled_dfs = [
        df.select(lit(name).alias("rule_name"), "*")
        for name, df in customers_by_rule.items()
    ]
    return portfolios.with_insurance(tables, union_all(labelled_dfs))


def table_as_role(
    spark: SparkSession,
    data_dir: str,
    rule_name: str,
    table: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return a table as the insurer's viewer role sees it under the given row-level security rule."""
    return build_viewer_role_view(
        read_customer_tables(spark, data_dir), rule_name
    ).table(table, *columns)


def secured_measure_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard insurance report page for each user under their directory roles."""
    tables = read_customer_tables(spark, data_dir)
    return secured.measures_by_user(tables, _read_role_members(spark, data_dir))


def measures_as_user(
    spark: SparkSession,
    data_dir: str,
    user_email: str,
    measures: Sequence[str],
    customers: secured.CustomerSlice = secured.CustomerSlice(),
) -> DataFrame:
    """Compute insurance measures by any customer columns, using only data the user's roles allow."""
    tables = read_customer_tables(spark, data_dir)
    members = _read_role_members(spark, data_dir)
    return secured.measures_for_user(tables, members, user_email, measures, customers)


def advisor_secured_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each banking advisor's customers with their account, contract and claim totals.

    Use ``table_as_user`` to get the underlying rows visible to one advisor.
    """
    tables = read_customer_tables(spark, data_dir)
    access_pairs = grants(BANKING_ADVISOR, tables, _read_role_members(spark, data_dir))
    return portfolios.build_customer_overview(tables, access_pairs)


def insurance_mapped_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims visible to each insurance user."""
    tables = read_customer_tables(spark, data_dir)
    access_pairs = grants(INSURANCE_USER, tables, _read_role_members(spark, data_dir))
    return portfolios.get_visible_claims(tables, access_pairs)


def insurance_measures_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the insurance measures shown in each insurance user's secured report."""
    tables = read_customer_tables(spark, data_dir)
    access_pairs = grants(INSURANCE_USER, tables, _read_role_members(spark, data_dir))
    return portfolios.insurance_by_viewer(tables, access_pairs)


def insurance_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consenting customers shared with the insurer and register the ``sc_insurance_customers`` view."""
    shared = build_insurer_view(read_customer_tables(spark, data_dir)).table(
        "bank_customers"
    )
    return _register_temp_views(shared, "insurance_customers")


def wealth_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium customers shared with wealth management and register the ``sc_wealth_customers`` view."""
    shared = build_wealth_view(read_customer_tables(spark, data_dir)).table(
        "bank_customers",
        "customer_id",
        "name",
        "region",
        "birth_date",
        "tier",
        "income_bracket",
    )
    return _register_temp_views(shared, "wealth_customers")


def wealth_assets_under_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assets under management for each customer mapped to a wealth user."""
    tables = read_customer_tables(spark, data_dir)
    access_pairs = rules.mapped_pairs(tables, "wealth").distinct()
    return portfolios.assets_under_management(tables, access_pairs)


def effective_access_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-to-customer access across all row-level security rules, with the granting roles."""
    return access_matrix(
        read_customer_tables(spark, data_dir), _read_role_members(spark, data_dir)
    )


def customer_visibility_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a customer-by-role matrix counting the users who have access."""
    return viewers_by_role(
        read_customer_tables(spark, data_dir), _read_role_members(spark, data_dir)
    )


def isolation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the advisor and insurer isolation checks, write the findings and return a summary."""
    findings = isolation.run_isolation_checks(
        read_customer_tables(spark, data_dir), _read_role_members(spark, data_dir)
    )
    return isolation.summarize_checks(
        OutputFolder(spark, out_dir).write_table("isolation_findings", findings)
    )


def table_access_decisions(
    spark: SparkSession, data_dir: str, permits_csv: str | None = None
) -> DataFrame:
    """Evaluate storage-level read access for each user and table.

    ``permits_csv``, with columns ``role_name,table_name,action``, replaces the default permissions.
    """
    if permits_csv:
        permissions = read_csv(spark, permits_csv, permits.PERMITS_SCHEMA)
    else:
        permissions = literal_table(
            spark, permits.DEFAULT_PERMITS, permits.PERMITS_SCHEMA
        )
    users = dimensions.get_accounts(read_table(spark, data_dir, "directory_objects"))
    return permits.evaluate_permits(
        users, _read_role_members(spark, data_dir), permissions
    )


def insurance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active contracts, premium and open claims by region and segment, with a grand total."""
    return portfolios.insurance_by_region_and_segment(
        read_customer_tables(spark, data_dir)
    )


def premium_customer_contracts(
    spark: SparkSession, data_dir: str, require_consent: bool = False
) -> DataFrame:
    """Count contracts per premium customer under the bridge rule, which ignores consent as deployed."""
    tables = read_customer_tables(spark, data_dir)
    rule = rules.in_segment(
        "PREMIUM", rules.bridged_customers("insurance", require_consent)
    )
    return portfolios.contracts_per_customer(tables, rule(tables))


def sharing_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the insurer's four candidate row-level security rules and flag exposure without consent."""
    return isolation.compare_insurer_rules(read_customer_tables(spark, data_dir))


def customer_model_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slicer's effect on every table under one-way, two-way and bridge cross-filtering."""
    return model.compute_slicer_metrics(
        model.build_customer_model(read_customer_tables(spark, data_dir))
    )


def insurance_by_date_role(
    spark: SparkSession,
    data_dir: str,
    date_roles: Sequence[str] = tuple(model.DATE_ROLES),
) -> DataFrame:
    """Compute monthly contract, claim and premium totals for each requested date role.

    For ``start`` and ``end``, a month includes the matching contracts and all their claims. For
    ``claim``, it includes the matching claims and their distinct contracts.
    """
    customer_model = model.build_customer_model(read_customer_tables(spark, data_dir))
    return model.compute_monthly_metrics(customer_model, date_roles)


def customer_model_request(
    spark: SparkSession,
    data_dir: str,
    selection: model.Selection = model.Selection(),
    by: str | None = None,
) -> DataFrame:
    """Compute row counts and total premium under the slicers and relationships in ``selection``.

    If ``by`` is given as ``table.column``, return one row per value of that column.
    """
    customer_model = model.build_customer_model(read_customer_tables(spark, data_dir))
    return model.compute_metrics(selection.applied_to(customer_model), by)


def customer_model_as_user(
    spark: SparkSession,
    data_dir: str,
    user_email: str,
    selection: model.Selection = model.Selection(),
    by: str | None = None,
) -> DataFrame:
    """Compute the ``customer_model_request`` metrics using only data the user's roles allow."""
    tables = read_customer_tables(spark, data_dir)
    members = _read_role_members(spark, data_dir)
    view = SecuredView.for_user(tables, members, user_email)
    return model.compute_viewer_metrics(view, selection, by)


def customer_model_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    selection: model.Selection = model.Selection(),
) -> DataFrame:
    """Return one table of the customer model, filtered by ``selection``."""
    customer_model = model.build_customer_model(read_customer_tables(spark, data_dir))
    return selection.applied_to(customer_model).tables[table]


def consent_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Update the consent history and return all its versions.

    Decisions are ingested in ``loads`` batches in entry order, each committed before the next.
    """
    history = ConsentHistory(OutputFolder(spark, out_dir))
    for load in split_loads_by_key(
        read_table(spark, data_dir, "customer_consents"), "bridge_id", loads
    ):
        history.add(load)
    return history.versions()


def consents_at(
    spark: SparkSession, out_dir: str, instant: datetime, revision: int | None = None
) -> DataFrame:
    """Return each customer's consent as of ``instant``, from the history stored in ``out_dir``.

    If ``revision`` is given, use only decisions ingested up to and including that revision.
    """
    return ConsentHistory(OutputFolder(spark, out_dir)).bridge_at(instant, revision)


def role_membership_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: str = QUARTER,
) -> DataFrame:
    """Write the quarterly access review, with a finding for each existing or missing role membership."""
    review = membership.review_memberships(
        read_customer_tables(spark, data_dir),
        read_table(spark, data_dir, "directory_objects"),
        read_events(spark, data_dir),
        quarter,
    )
    return OutputFolder(spark, out_dir).write_table("role_membership_review", review)


def _register_temp_views(shared: DataFrame, name: str) -> DataFrame:
    """Register a session-scoped temp view and a ``global_temp`` view for other sessions."""
    shared.createOrReplaceTempView(domains.SHORTCUT_PREFIX + name)
    shared.createOrReplaceGlobalTempView(domains.SHORTCUT_PREFIX + name)
    return shared


def _read_role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.get_role_members(read_table(spark, data_dir, "directory_objects"))

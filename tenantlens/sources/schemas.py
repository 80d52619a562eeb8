"""Explicit schemas for the input tables. Schema inference is never used, for any format."""

API_CALLS = """
    request_id string, time_generated timestamp, time_received timestamp, app_id string,
    user_id string, request_uri string, request_method string, response_status_code int,
    duration_ms int, ip_address string, user_agent string, resource_tenant_id string,
    operation_id string
"""

DIRECTORY_OBJECTS = """
    id string, object_type string, display_name string, account_enabled boolean,
    user_principal_name string, mail string, job_title string, department string,
    roles array<string>, app_id string, service_principal_type string,
    app_owner_organization_id string
"""

# The columns of an audit event in the semicolon-separated exchange file.
ACTIVITY_FILE = """
    id string, creation_time string, operation string, user_id string, user_type string,
    user_key string, activity string, item_name string, workspace_name string,
    workspace_id string, object_id string, dataset_name string, dataset_id string,
    report_name string, report_id string, report_type string, capacity_id string,
    capacity_name string, client_ip string, user_agent string, is_success boolean,
    request_id string, activity_id string, distribution_method string, consumption_method string
"""

ACTIVITY_EVENTS = f"""
    row_id bigint, fetched_at timestamp, {ACTIVITY_FILE},
    gateway_id string, datasource_type string, connection_name string
"""

LANDED_FILES = """
    file_id bigint, source string, path string, fetched_at timestamp, http_status int,
    elapsed_ms int, body string
"""

BANK_CUSTOMERS = """
    customer_id string, name string, region string, segment string, advisor_email string,
    birth_date date, email string, phone string, monthly_income decimal(12,2)
"""

CUSTOMER_HOLDINGS = """
    holding_id string, customer_id string, business_line string, product_type string,
    balance decimal(15,2), currency string
"""

CUSTOMER_CONSENTS = """
    bridge_id string, customer_id string, business_line string, consent boolean,
    consent_at timestamp, sharing_scope string
"""

CUSTOMER_ACCESS = "user_email string, customer_id string, business_line string"

INSURANCE_CONTRACTS = """
    contract_id string, customer_id string, contract_type string, product_label string,
    start_date date, end_date date, premium decimal(12,2), status string
"""

INSURANCE_CLAIMS = """
    claim_id string, contract_id string, claim_date date, claim_type string,
    amount decimal(12,2), status string, description string
"""

POLICIES = "array<struct<group_user_name: string, roles: array<string>>>"

SUBSCRIPTION = """struct<
    subscription_id: string, owner: string, description: string, last_status: string,
    last_run_time: timestamp, event_type: string, is_data_driven: boolean,
    parameter_values: array<struct<name: string, value: string>>
>"""

REPORT_CATALOG = f"""
    path string, name string, parent_path string, type_name string, created_by string,
    creation_date timestamp, modified_by string, modified_date timestamp, size_bytes bigint,
    refresh_class string, inherit_parent boolean, policies {POLICIES},
    data_source struct<
        extension: string, connect_string: string, credential_retrieval: string,
        windows_credentials: boolean, impersonate_user: boolean, user_name: string
    >,
    uses array<string>, subscriptions array<{SUBSCRIPTION}>
"""

REPORT_EXECUTIONS = """
    log_entry_id bigint, item_path string, user_name string, request_type string,
    item_action string, render_format string, report_parameters string, source_path string,
    time_start timestamp, time_end timestamp, time_data_retrieval bigint,
    time_processing bigint, time_rendering bigint, status string, byte_count bigint,
    row_count bigint
"""

BACKUP_FILES = "path string, modified_at timestamp, body binary"

BACKUP_MANIFEST = """
    entry_id bigint, path string, recorded_at timestamp, size_bytes bigint, sha256 string
"""

TABLES = {
    "api_calls": API_CALLS,
    "directory_objects": DIRECTORY_OBJECTS,
    "activity_events": ACTIVITY_EVENTS,
    "landed_files": LANDED_FILES,
    "bank_customers": BANK_CUSTOMERS,
    "customer_holdings": CUSTOMER_HOLDINGS,
    "customer_consents": CUSTOMER_CONSENTS,
    "customer_access": CUSTOMER_ACCESS,
    "insurance_contracts": INSURANCE_CONTRACTS,
    "insurance_claims": INSURANCE_CLAIMS,
    "report_catalog": REPORT_CATALOG,
    "report_executions": REPORT_EXECUTIONS,
    "backup_files": BACKUP_FILES,
    "backup_manifest": BACKUP_MANIFEST,
}

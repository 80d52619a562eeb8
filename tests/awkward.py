"""Tables sampled from small pools of edge-case values to produce ties, duplicates and orphan keys.

All data is synthetic, including the deliberately malformed JSON, timestamps and log lines.
"""

import hashlib
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.builders import utc_timestamp

TEXTS = [
    None,
    "",
    " padded ",
    'say "hi", ok; \\',
    "two\nlines",
    "cr\r\nlf",
    "é",
    "日本",
    "😀",
    "ﬀ",
]
EMAIL_ADDRESSES = [
    None,
    "",
    "ann@x",
    "ANN@x",
    "ann@x ",
    "bob@x",
    "cy@x",
    "old@x",
    "Élo@x",
    "sp@app.x",
]
FLAGS = [None, True, True, False]
GUID = "0A1b2c3d-0000-4000-8000-0123456789ab"
URIS = [
    None,
    "",
    "?only=query",
    "https://graph.example/v1.0/",
    f"HTTPS://GRAPH.EXAMPLE/V1.0/Users/{GUID}//?a=/drive?b",
    f"https://graph.example/v1.0/users/{GUID}/messages/{GUID}0",
    "https://graph.example/beta/security/alerts?x=\n/users",
    "https://graph.example/v1.0/reports/usage(PERIOD='D7')/",
    "https://graph.example/v1.0/sites/root?$filter=/auditLogs",
    "https://graph.example/v1.0/security/AUDITLOGS/directoryRoles",
    "https://graph.example/v2/me/mailFolders/é(period='it's')",
    "https://graphXexample/v1.0/me/events\n",
]
# The period boundaries used by the jobs, plus one microsecond before and after each.
TIMESTAMPS = [
    utc_timestamp(day) + timedelta(microseconds=offset)
    for day in (
        "2025-10-31",
        "2025-12-15",
        "2026-01-01",
        "2026-03-01",
        "2026-03-02",
        "2026-03-04",
        "2026-03-25",
        "2026-03-31",
        "2026-04-01",
    )
    for offset in (-1, 0, 1)
]
TIMESTAMP_STRINGS = [
    *(f"{ts:%Y-%m-%dT%H:%M:%S}{zone}" for ts in TIMESTAMPS for zone in ("", "Z")),
    *(
        None,
        "",
        "n/a",
        "2026-02-30T10:15:00",
        "2026-03-26 10:00:00",
        "2026-03-26T24:00:00",
    ),
    *(
        "2026-03-26T10:00:00.5Z",
        "2026-03-26T10:00:00Z\n",
        "2026-3-26T10:00:00",
        "2026-03-26",
    ),
]
OPERATIONS = [
    None,
    "",
    "ViewReport",
    "viewreport",
    "RefreshView",
    "ExportView",
    "ExportReport",
]
OPERATIONS += ["GetDatasources", "DeleteConnection", "BindToGateway", "RefreshDataset"]
KEYS = [None, "", "k1", "K1", "k2", "k3"]
ROLES = [
    None,
    "",
    "BankingAdvisor",
    "InsuranceUser",
    "WealthAdvisor",
    "AdminFull",
    "adminfull",
]
CUSTOMERS = [f"c{index}" for index in range(14)]
AMOUNTS = [
    None,
    *map(Decimal, ["-0.40", "0.50", "1999.99", "2000", "10000", "1234567.50"]),
]
PATHS = [f"/{name}" for name in "a A b c d e f g h i j k l m n o p q r s".split()]
PATHS += ["//é x/y&z+%2F~*", '/q"uo,te;']
URLS = [
    "https://one/reports",
    "HTTPS://ONE/reports",
    "http://two/reportserver",
    "http://3/reports",
]
API_SOURCES = [
    "workspaces",
    "items",
    "capacities",
    "refreshables",
    "signIns",
    "directoryAudits",
]


class RowGenerator(random.Random):
    """Generates random rows. A pool is a list of values; callables are evaluated on each sample."""

    def value(self, pool):
        value = pool if callable(pool) else self.choice(pool)
        return value() if callable(value) else value

    def row(self, **pools) -> dict:
        return {name: self.value(pool) for name, pool in pools.items()}

    def record(self, **pools) -> dict:
        """Like ``row``, but omit each null field with 50% probability."""
        return {
            k: v
            for k, v in self.row(**pools).items()
            if v is not None or self.random() < 0.5
        }

    def some(self, pool, most: int = 3):
        """Return a pool that produces null or a list of zero to ``most`` values from ``pool``."""
        return [
            None,
            *[lambda: [self.value(pool) for _ in range(self.randint(0, most))]] * 4,
        ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = RowGenerator(seed)
    return {
        "api_calls": _calls(rng),
        "directory_objects": _generate_directory_objects(rng),
        "activity_events": _events(rng),
        "landed_files": _assign_ids(
            "file_id", _generate_pages(rng) + _generate_server_files(rng), rng
        ),
        **_generate_customer_tables(rng),
        "report_catalog": _generate_catalog(rng),
        "report_executions": _generate_executions(rng),
        **_generate_backups(rng),
    }


def _assign_ids(
    key: str, rows: list[dict], rng: RowGenerator, id_factory=int
) -> list[dict]:
    rng.shuffle(rows)
    return [row | {key: id_factory(index)} for index, row in enumerate(rows)]


def _calls(rng: RowGenerator) -> list[dict]:
    calls = []
    for index in range(400):
        row = rng.row(
            time_generated=TIMESTAMPS + [utc_timestamp("2026-03-26 10:00")] * 12,
            app_id=KEYS,
            user_id=[None, "", "gone", *map(str, range(6))],
            request_uri=URIS,
            request_method=[None, "", "GET", "post", "PUT", "Patch", "DELETE"],
            response_status_code=[None, 200, 200, 399, 400, 401, 403, 429, 499, 500],
            duration_ms=[None, -5, 0, 10, 2000, 2001, 30000],
            ip_address=KEYS,
            user_agent=TEXTS,
        )
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 200000]))
        received = row["time_generated"] + delay
        calls.append(row | {"request_id": str(index), "time_received": received})
    return calls + calls[:20] + calls[:1] * 200


def _generate_directory_objects(rng: RowGenerator) -> list[dict]:
    rows = [
        rng.row(
            object_type=["user", "user", "servicePrincipal", "group"],
            display_name=TEXTS,
            account_enabled=[None, False, False, True],
            user_principal_name=EMAIL_ADDRESSES,
            mail=[*EMAIL_ADDRESSES, *[None] * 12],
            department=[None, "", "IT", "it", "IT "],
            roles=rng.some(ROLES),
            app_id=[*KEYS[:-1], "idle"],
            app_owner_organization_id=[
                None,
                "other",
                "00000000-0000-4000-8000-00000000C0DE",
            ],
        )
        for _ in range(30)
    ]
    return _assign_ids("id", rows, rng, str)


def _events(rng: RowGenerator) -> list[dict]:
    rows = [
        rng.row(
            fetched_at=TIMESTAMPS,
            id=[
                None,
                "",
                " ",
                *[lambda: rng.choice("eE") + str(rng.randrange(500))] * 12,
            ],
            creation_time=TIMESTAMP_STRINGS,
            operation=OPERATIONS,
            activity=OPERATIONS,
            user_id=EMAIL_ADDRESSES,
            user_type=[None, "Regular", "ServicePrincipal", "serviceprincipal"],
            is_success=FLAGS,
            **dict.fromkeys(
                ["workspace_id", "dataset_id", "report_id", "capacity_id"], KEYS
            ),
            **dict.fromkeys(
                ["item_name", "workspace_name", "user_agent", "client_ip"], TEXTS
            ),
        )
        for _ in range(600)
    ]
    return _assign_ids("row_id", rows, rng)


def _generate_record(rng: RowGenerator, source: str):
    def make_entity_pool(name_field: str) -> list:
        return [None, lambda: rng.record(id=KEYS, **{name_field: TEXTS})]

    def generate_initiator() -> dict:
        return rng.record(
            user=make_entity_pool("userPrincipalName"),
            app=make_entity_pool("displayName"),
        )

    numbers = [None, 0, 3, 7, 12, "n/a"]
    states = [None, "Active", "ACTIVE"]
    fields_by_source = {
        "workspaces": dict(name=TEXTS, type=KEYS, state=states, capacityId=KEYS),
        "items": dict(name=TEXTS, type=KEYS, workspaceId=KEYS, description=TEXTS),
        "capacities": dict(
            displayName=TEXTS, sku=KEYS, admins=rng.some(EMAIL_ADDRESSES)
        ),
        "refreshables": dict(
            kind=KEYS,
            startTime=TIMESTAMP_STRINGS,
            refreshCount=numbers,
            refreshFailures=numbers,
            averageDuration=[*numbers, 1.5, 1e-7, "1,5"],
            refreshesPerDay=numbers,
            capacity=make_entity_pool("displayName"),
            group=make_entity_pool("name"),
        ),
        "signIns": dict(
            createdDateTime=TIMESTAMP_STRINGS,
            appId=KEYS,
            appDisplayName=TEXTS,
            isInteractive=FLAGS,
            status=[None, {}, {"errorCode": 50126}],
        ),
        "directoryAudits": dict(
            activityDateTime=TIMESTAMP_STRINGS,
            result=[None, "", "Success", "failure"],
            initiatedBy=generate_initiator,
            targetResources=rng.some(make_entity_pool("displayName")),
        ),
    }
    if rng.random() < 0.1:
        return rng.choice(
            [None, 7, '{"id": "text"}', [{"id": "nested"}], {"ID": "upper"}]
        )
    ids = [*KEYS, lambda: f"r{rng.randrange(40)}"]
    return rng.record(
        id=ids, unknown=[None, {"id": "inner"}], **fields_by_source[source]
    )


def _generate_pages(rng: RowGenerator) -> list[dict]:
    pages = []
    for source in API_SOURCES * 24:
        envelope_key = rng.choice(
            ["value", "workspaces", "itemEntities", "items", "capacities"]
        )
        payload = rng.record(
            value=[None, [], {"id": "x"}, "[1]"], Items=[None, [{"id": "no"}]]
        )
        payload[envelope_key] = [
            _generate_record(rng, source) for _ in range(rng.randint(0, 8))
        ]
        body = json.dumps(
            payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            body[:-1],
            f"{body}x",
            f"{body}]",
            f"[{body}]",
            body + body,
        ]
        pages.append(
            rng.row(
                source=[source],
                path=KEYS[1:],
                fetched_at=[
                    TIMESTAMPS[6],
                    TIMESTAMPS[7],
                    TIMESTAMPS[9],
                    TIMESTAMPS[10],
                ],
                http_status=[None, 429, *[200] * 12],
                body=[*malformed, *[body, f" \n{body}\r\n"] * 12],
            )
        )
    # Add two later fetches that contain no valid records.
    late_fetch = {"path": "late", "fetched_at": TIMESTAMPS[-4], "http_status": 200}
    pages.append(late_fetch | {"source": "items", "body": '{"value": []}'})
    pages.append(
        late_fetch
        | {"source": "refreshables", "body": '{"value": [{"name": "no id"}]}'}
    )
    return pages


def _generate_server_files(rng: RowGenerator) -> list[dict]:
    def generate_log_line() -> str:
        timestamp = (
            f"2026-{rng.choice(['02-28', '02-30', '03-01'])} 0{rng.randrange(3)}:00:00"
        )
        backup_prefix = (
            f"{timestamp} INFO Backup class=32 subclass={rng.choice('1123')} database="
        )
        return rng.choice(
            [
                *(
                    backup_prefix + name
                    for name in ("db", "db", "DB", "d b", "db\r", "")
                ),
                *(
                    "",
                    "  inner error",
                    f"{timestamp} ERROR stop",
                    f"unFAILing on {timestamp}\r",
                ),
            ]
        )

    start = utc_timestamp("2026-03-31 22:50")
    probes = [
        rng.row(
            source=["probe"],
            path=URLS,
            fetched_at=lambda: start + timedelta(minutes=rng.randrange(90)),
            http_status=[None, 199, 200, 200, 299, 300, 404, 503],
            elapsed_ms=[None, 10, 3000, 3001],
            body=[None, "", "<TITLE>Report Server</title>", "PBIRS é", "<title>"],
        )
        for _ in range(300)
    ]
    logs = [
        rng.row(
            source=["serverLog"],
            path=["one.log", "two.log"],
            fetched_at=TIMESTAMPS[:2],
            body=[
                None,
                *[lambda: "\n".join(generate_log_line() for _ in range(60))] * 6,
            ],
        )
        for _ in range(14)
    ]
    lists = {
        "serverList": "one\r\n\n TWO\t\r\nOne\n3\nfour",
        "portalRegister": f" {URLS[1]}\r\n\n",
    }
    list_files = [
        dict(source=k, path=k, fetched_at=start, body=v) for k, v in lists.items()
    ]
    return probes + logs + list_files


def _generate_customer_tables(rng: RowGenerator) -> dict[str, list[dict]]:
    def generate_rows(count: int, **pools) -> list[dict]:
        return [rng.row(**pools) for _ in range(count)]

    customer_ids = [*CUSTOMERS[:-2], "C1", "erased"]
    business_lines = ["banking", "insurance", "wealth", "Insurance"]
    customers = generate_rows(
        len(CUSTOMERS),
        name=TEXTS,
        region=[None, "", "North"],
        segment=[None, "PREMIUM", "premium", "Premium", "YOUNG"],
        advisor_email=EMAIL_ADDRESSES,
        birth_date=[None, date(1950, 2, 28)],
        monthly_income=AMOUNTS,
    )
    holdings = generate_rows(
        80,
        customer_id=[None, *customer_ids],
        business_line=business_lines,
        balance=AMOUNTS,
        currency=[None, "EUR", "EUR", "eur"],
    )
    consents = generate_rows(
        90,
        customer_id=customer_ids,
        business_line=business_lines[1:],
        consent=FLAGS,
        consent_at=[None, *TIMESTAMPS[:2]],
        sharing_scope=TEXTS,
    )
    contracts = generate_rows(
        20,
        customer_id=customer_ids,
        premium=AMOUNTS,
        status=[None, "ACTIVE", "active", "X"],
    )
    claims = generate_rows(
        50,
        contract_id=[*map(str, range(15)), "purged"],
        amount=AMOUNTS,
        status=[None, "OPEN", "open", "CLOSED"],
        description=TEXTS,
    )
    dates = [
        None,
        date(2025, 12, 31),
        date(2026, 1, 1),
        date(2026, 1, 31),
        date(2026, 2, 1),
    ]
    for index, row in enumerate(contracts):
        row |= {"start_date": dates[index % 4], "end_date": dates[index % 5]}
    for index, row in enumerate(claims):
        row["claim_date"] = dates[index % 4]
    return {
        "bank_customers": _assign_ids(
            "customer_id", customers, rng, CUSTOMERS.__getitem__
        ),
        "customer_holdings": _assign_ids("holding_id", holdings, rng, str),
        "customer_consents": _assign_ids("bridge_id", consents, rng, str),
        "customer_access": generate_rows(
            90,
            user_email=EMAIL_ADDRESSES,
            customer_id=[None, "", *customer_ids],
            business_line=business_lines,
        ),
        "insurance_contracts": _assign_ids("contract_id", contracts, rng, str),
        "insurance_claims": _assign_ids("claim_id", claims, rng, str),
    }


def _generate_catalog(rng: RowGenerator) -> list[dict]:
    def generate_policy() -> dict:
        roles = [
            None,
            "",
            "Browser",
            "browser",
            "Browser ",
            "Content Manager",
            "Custom",
        ]
        return rng.row(group_user_name=KEYS, roles=rng.some(roles))

    def generate_parameter() -> dict:
        values = [
            None,
            "",
            "Reports@LEGACY.example; A@legacyXexample",
            "b@legacy.example$1\\",
        ]
        return rng.row(name=[None, "TO", "cc", "Subject"], value=values)

    def generate_subscription() -> dict:
        return rng.row(
            subscription_id=KEYS,
            description=TEXTS,
            last_status=[
                None,
                "",
                "MAIL SENT TO a",
                " File written",
                "Failure: Mail sent to",
            ],
            last_run_time=[None, *TIMESTAMPS[-6:]],
            is_data_driven=FLAGS,
            parameter_values=rng.some([None, generate_parameter, generate_parameter]),
        )

    def generate_data_source() -> dict:
        return rng.row(
            connect_string=[None, "sql-old-01;sql-old;SQL-OLD", "sql-new-01"],
            credential_retrieval=[None, "Store", "store", "Prompt"],
        )

    return [
        rng.row(
            path=[path],
            name=[path],
            parent_path=[None, "/missing", *PATHS],
            type_name=["Folder", *["Report"] * 3, *["DataSource"] * 2, "report"],
            created_by=[*EMAIL_ADDRESSES, " bob@x ", " ", "left@x"],
            creation_date=[
                utc_timestamp("2023-12-31 23:59:59"),
                utc_timestamp("2024-01-01"),
            ],
            size_bytes=[None, 0, 5, 2**31],
            refresh_class=[
                None,
                "operational",
                "analytical",
                "historical",
                "Operational",
            ],
            inherit_parent=[None, False, True, True, True],
            policies=rng.some(
                [None, generate_policy, generate_policy, generate_policy]
            ),
            data_source=[None, generate_data_source, generate_data_source],
            uses=rng.some([None, "", "/B", "/retired", "/Retired", *PATHS], most=4),
            subscriptions=rng.some(
                [
                    None,
                    generate_subscription,
                    generate_subscription,
                    generate_subscription,
                ],
                most=18,
            ),
        )
        for path in PATHS
    ]


def _generate_executions(rng: RowGenerator) -> list[dict]:
    rows = []
    for _ in range(700):
        start = rng.choice(TIMESTAMPS[9:]) + timedelta(
            minutes=rng.choice([0, 15, 60, 360, 1320])
        )
        duration_minutes = rng.choice([None, -1, 0, 10, 15, 30, 31, 60, 3000])
        row = rng.row(
            item_path=[None, "", "/retired", *PATHS, *PATHS[:2] * 8],
            source_path=KEYS,
            user_name=[*EMAIL_ADDRESSES, *"stuvwxyz"],
            request_type=["Interactive", "Scheduled", "Subscription"],
            item_action=["Render", "DataRefresh", "DataRefresh"],
            render_format=[None, "", "CSV"],
            report_parameters=[
                None,
                "",
                "a=1;a=x y+*~;=v;n=;bare;; é =b=c&d",
                ";",
                "k=\n",
            ],
            status=[None, "", "rsSuccess", "rsSuccess", "RSSUCCESS", "rsError"],
            byte_count=[None, -1, 0, 9],
            time_data_retrieval=[None, -9, 1, 1, 10**7],
            time_processing=[0, 1, 2],
            time_rendering=[0],
        )
        end = (
            None
            if duration_minutes is None
            else start + timedelta(minutes=duration_minutes)
        )
        rows.append(row | {"time_start": start, "time_end": end})
    return _assign_ids("log_entry_id", rows, rng)


def _generate_backups(rng: RowGenerator) -> dict[str, list[dict]]:
    bodies = [b"", b"\x00\xff", b"\x00\xfe"]
    digests = [hashlib.sha256(body).hexdigest() for body in bodies]
    entries = [
        rng.row(
            path=PATHS[3:],
            recorded_at=TIMESTAMPS[:2],
            size_bytes=[None, 0, 2, 2],
            sha256=[None, "", *digests, *map(str.upper, digests)],
        )
        for _ in range(50)
    ]
    files = [{"path": path, "body": rng.choice([None, *bodies])} for path in PATHS[:-3]]
    return {
        "backup_files": files,
        "backup_manifest": _assign_ids("entry_id", entries, rng),
    }

"""Test data builders. All names, addresses and text here and in the tests are synthetic."""

import json
from datetime import datetime
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.sources import schemas

_id_counter = count(1)


def utc_timestamp(iso_string: str) -> datetime:
    """Parse a naive UTC datetime, as returned by ``collect_sorted_rows`` and accepted by Arrow."""
    return datetime.fromisoformat(iso_string)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = _arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(folder: Path, **rows: list) -> str:
    folder.mkdir(exist_ok=True)
    assert set(rows) <= set(schemas.TABLES)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_api_call(timestamp: str, received: str | None = None, **columns) -> dict:
    return {
        "request_id": f"call-{next(_id_counter)}",
        "time_generated": utc_timestamp(timestamp),
        "time_received": utc_timestamp(received or timestamp),
        "app_id": "app",
        "request_uri": "https://graph.example/v1.0/users",
        "request_method": "GET",
        "response_status_code": 200,
        "duration_ms": 100,
        **columns,
    }


def event(created: str | None, fetched: str = "2026-03-31", **columns) -> dict:
    row_id = next(_id_counter)
    return {
        "row_id": row_id,
        "id": f"event-{row_id}",
        "fetched_at": utc_timestamp(fetched),
        "creation_time": created,
        "operation": "ViewReport",
        "is_success": True,
        **columns,
    }


def make_landed_file(source: str, fetched: str, body: str | None, **columns) -> dict:
    return {
        "file_id": next(_id_counter),
        "source": source,
        "path": source,
        "fetched_at": utc_timestamp(fetched),
        "http_status": 200,
        "body": body,
        **columns,
    }


def page(source: str, fetched: str, *records, **columns) -> dict:
    return make_landed_file(source, fetched, json.dumps({"value": records}), **columns)


def make_probe(url: str, timestamp: str, status: int | None, **columns) -> dict:
    return (
        make_landed_file("probe", timestamp, None, path=url, http_status=status)
        | columns
    )


def make_catalog_item(path: str, type_name: str = "Report", **columns) -> dict:
    return {
        "path": path,
        "name": path.rpartition("/")[2],
        "type_name": type_name,
        "creation_date": utc_timestamp("2025-01-01"),
        **columns,
    }


def refresh(start: str, end: str | None = None, **columns) -> dict:
    return {
        "log_entry_id": next(_id_counter),
        "item_path": "/report",
        "request_type": "Scheduled",
        "item_action": "DataRefresh",
        "time_start": utc_timestamp(start),
        "time_end": end and utc_timestamp(end),
        "status": "rsSuccess",
        **columns,
    }


def make_render_execution(
    start: str, processing_ms: int | None = None, **columns
) -> dict:
    timings = {
        "time_data_retrieval": 0,
        "time_processing": processing_ms,
        "time_rendering": 0,
    }
    return refresh(start, item_action="Render", **timings, **columns)


def make_application(app_id: str, name: str | None, **columns) -> dict:
    return {
        "id": f"principal-{next(_id_counter)}",
        "object_type": "servicePrincipal",
        "app_id": app_id,
        "display_name": name,
        **columns,
    }


def make_user(principal_name: str, *roles: str, **columns) -> dict:
    return {
        "id": f"user-{next(_id_counter)}",
        "object_type": "user",
        "user_principal_name": principal_name,
        "account_enabled": True,
        "roles": list(roles),
        **columns,
    }

from datetime import date

import pytest

from tenantlens.sources.catalog import Namespace
from tenantlens.sources.layout import Layout
from tenantlens.sources.outputs import OutputFolder
from tests.comparison import assert_rows

SCHEMA = "name string, day date"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def test_other_session_reads_published_snapshot_of_stored_table(spark, frame, tmp_path):
    out = OutputFolder(spark, str(tmp_path / "it's 100% ${here}"))
    table = out.stored_table("visits", Layout(["day"]))
    other_session = spark.newSession()
    table.append(frame(SCHEMA, [("a", MONDAY), ("b", TUESDAY), ("c", None)]))
    Namespace(out, "stored").publish("visits")
    assert_rows(
        other_session.table("stored.visits").select("name"), ("a",), ("b",), ("c",)
    )

    table.replace(frame(SCHEMA, [("d", MONDAY)]), [MONDAY])
    assert_rows(
        other_session.sql("SELECT name FROM stored.visits WHERE day = '2026-03-02'"),
        ("a",),
    )
    Namespace(out, "stored").publish("visits")
    assert_rows(
        other_session.table("stored.visits"), ("d", MONDAY), ("b", TUESDAY), ("c", None)
    )
    monday_df = other_session.sql(
        "SELECT name FROM stored.visits WHERE day = '2026-03-02'"
    )
    assert (
        "PartitionFilters: [isnotnull(day" in monday_df._jdf.queryExecution().toString()
    )

    table.replace(frame(SCHEMA, []))
    Namespace(out, "stored").publish("visits")
    assert other_session.table("stored.visits").isEmpty()
    assert other_session.sql("SHOW TABLES IN stored_files").count() == 2


def test_publish_all_registers_tables_without_copying_data(spark, frame, out):
    df = frame(SCHEMA, [("a", MONDAY), ("b", TUESDAY)])
    out.write_table("flat", df)
    out.write_table("by_day", df, Layout(["day"]))
    out.stored_table("history").append(df)
    out.export("listing.csv", df)
    assert Namespace(out, "restored").publish_all() == ["by_day", "flat", "history"]
    for name in ("by_day", "flat", "history"):
        published_df = spark.newSession().table(f"restored.{name}")
        assert_rows(published_df, ("a", MONDAY), ("b", TUESDAY))
        assert all(f"{out.path}/{name}/" in file for file in published_df.inputFiles())


def test_invalid_namespace_identifier_is_rejected(out):
    with pytest.raises(ValueError, match="lower-case word"):
        Namespace(out, "a; DROP TABLE b")

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, when

from tenantlens.llm import jobs
from tenantlens.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tenantlens.llm.statements import EXACT_COPY_GROUPS_SQL
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.texts import prose

LONG_TEXT = prose(300_000, "long")
TEXTS = [
    "a b",
    "ab",
    " a\tb\r\n\x0b\x0c",
    "a\xa0b",
    "AB",
    "b a",
    "b\na",
    None,
    "",
    " ",
    "é😀",
    "é 😀",
]
ROWS = list(enumerate([*TEXTS, LONG_TEXT, LONG_TEXT + " ", LONG_TEXT + "."]))


def colliding(content):
    return (length(content) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding])
def test_groups_match_brute_force_even_with_hash_collisions(docs, content_hash):
    expected = brute_force.exact_copies(ROWS)
    groups_df = find_exact_duplicates(docs(ROWS), content_hash=content_hash)
    assert {row[0]: row[1:] for row in collect_sorted_rows(groups_df)} == expected

    deduped_df = drop_exact_duplicates(docs(ROWS), content_hash=content_hash)
    assert deduped_df.columns == docs(ROWS).columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {v[0] for v in expected.values()}
    )


def test_keeps_one_row_per_group_and_orders_null_ids_last(docs):
    df = docs([(7, "x"), (7, "x"), (None, "x"), (None, "y"), (None, "y"), (7, "z")])
    x_hash, y_hash, z_hash = (
        hashlib.sha256(text).hexdigest() for text in (b"x", b"y", b"z")
    )
    assert sorted(collect_sorted_rows(find_exact_duplicates(df)), key=str) == sorted(
        [
            (7, 7, 3, True, x_hash),
            (7, 7, 3, False, x_hash),
            (None, 7, 3, False, x_hash),
            (None, None, 2, True, y_hash),
            (None, None, 2, False, y_hash),
            (7, 7, 1, True, z_hash),
        ],
        key=str,
    )
    deduped_df = drop_exact_duplicates(df).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == [(None, "y"), (7, "x"), (7, "z")]


def test_empty_input_returns_empty_result(docs):
    assert (
        find_exact_duplicates(docs([])).isEmpty()
        and drop_exact_duplicates(docs([])).isEmpty()
    )


def test_skewed_group_is_split_across_tasks_without_python_udfs(cramped):
    text = when(col("id") % 3 == 0, "the same").otherwise(col("id").cast("string"))
    df = cramped.range(0, 60_000, numPartitions=8).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    stats_df = find_exact_duplicates(df).agg(count_if("kept"), F.max("group_size"))
    assert stats_df.collect() == [(40_001, 20_000)]
    plan = stats_df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan and "Python" not in plan and "Arrow" not in plan


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.execute(EXACT_COPY_GROUPS_SQL).fetchall()
    assert sorted(
        collect_sorted_rows(jobs.exact_copy_groups(spark, sample_dir))
    ) == sorted(expected)

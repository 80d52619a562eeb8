import re

import pytest
from pyspark.sql.functions import col, count_if, length, lit, spark_partition_id

from tenantlens.llm import jobs
from tenantlens.llm.merkle import (
    TreeShape,
    root_from_proof,
    build_merkle_manifest,
    verify_rows,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.texts import prose

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"
FIELDS = ["doc_id", "source", "text"]


def make_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (7 * n % 1009 - 500, source, prose(3, n)) for n, source in enumerate(sources)
    ]


def assert_equals_brute_force(manifest_df, rows, fanout):
    actual = [(*row[:5], list(map(tuple, row.proof))) for row in manifest_df.collect()]
    expected = [
        (*row[:2], *rest) for row, *rest in brute_force.merkle_manifest(rows, fanout)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "shape, sizes",
    [
        (
            TreeShape(),
            {"a": 1, "b": 2, "c": 16, "d": 17, "e": 256, "f": 257, "g": 4097},
        ),
        (
            TreeShape(3, 2),
            {f"source {size}": size for size in (*range(1, 12), 27, 28, 81, 82)},
        ),
        (TreeShape(), {"alone": 1}),
    ],
    ids=["full and overfull runs", "three tiers of blocks", "one row"],
)
def test_hashes_and_proofs_match_brute_force(docs, shape, sizes):
    rows = make_rows(sizes)
    manifest_df = build_merkle_manifest(
        docs(rows, SOURCE_DOCS_SCHEMA), FIELDS, shape=shape
    )
    assert_equals_brute_force(manifest_df, rows, shape.fanout)


def test_handles_nulls_duplicate_rows_long_texts_and_source_ordering(docs):
    rows = [
        (None, None, None),
        (None, None, ""),
        (1, None, "-"),
        (1, "", "é" * 1_000_000),
    ]
    rows += [(2, "￿", "b"), (2, "￿", "a"), *[(3, "😀", "same")] * 3, (10, "Z", "1:a")]
    df = docs(rows, SOURCE_DOCS_SCHEMA).withColumns(
        dict.fromkeys(["tree", "node", "proof"], lit(0))
    )
    assert_equals_brute_force(
        build_merkle_manifest(df, FIELDS, shape=TreeShape(2)), rows, 2
    )


def test_empty_input_returns_empty_manifest(docs):
    manifest_df = build_merkle_manifest(
        docs([], SOURCE_DOCS_SCHEMA), FIELDS, note=length("text")
    )
    assert manifest_df.columns == [
        "doc_id",
        "source",
        "leaf",
        "subroot",
        "root",
        "proof",
        "note",
    ]
    assert manifest_df.isEmpty()


def test_modified_and_added_rows_fail_verification_even_with_forged_manifest(docs):
    rows = [(n, "ab"[n % 2], f"text {n}") for n in range(40)]
    manifest_df = build_merkle_manifest(docs(rows, SOURCE_DOCS_SCHEMA), FIELDS)
    # Simulate tampering by modifying two rows and adding one.
    tampered_rows = [(0, "a", "Text 0"), (1, "a", "text 1"), *rows[2:], (40, "a", None)]
    forged_df = manifest_df.limit(1).withColumn(
        "leaf", lit(brute_force.merkle_leaf(tampered_rows[0]))
    )
    root = manifest_df.first().root
    result_df = verify_rows(
        docs(tampered_rows, SOURCE_DOCS_SCHEMA),
        FIELDS,
        manifest_df.union(forged_df),
        root,
    )
    assert dict(collect_sorted_rows(result_df.drop("leaf"))) == {
        n: 2 <= n < 40 for n in range(41)
    }


def test_skewed_source_of_duplicate_rows_is_split_across_tasks_without_join(cramped):
    constant_cols = {"doc_id": lit(1), "source": lit("hot"), "text": lit("x")}
    manifest_df = build_merkle_manifest(
        cramped.range(8000).withColumns(constant_cols), FIELDS, shape=TreeShape(8, 2)
    )
    partition_counts_df = manifest_df.groupBy(spark_partition_id()).agg(
        count_if(root_from_proof("leaf", "proof") == col("root"))
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 8000 and max(counts) < 8000 / 4
    plan = partition_counts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Python|Arrow", plan)


def test_job_proofs_verify_every_document_against_single_root(
    spark, sample_dir, sample_texts
):
    manifest_df = jobs.dataset_manifest(spark, sample_dir)
    (root_row,) = (
        manifest_df.groupBy("root", root_from_proof("leaf", "proof")).count().collect()
    )
    assert root_row[0] == root_row[1] and root_row[2] == len(sample_texts)

import random
from itertools import combinations

import numpy as np
import pytest

from tenantlens.llm import jaccard_join as module
from tenantlens.llm import jobs
from tenantlens.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tenantlens.llm.shingles import choose_min_prefix_matches
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.texts import replace_words, prose, words


def components(members_df):
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in members_df.collect()
    }


def make_edge_case_corpus():
    """Build borderline duplicates, a transitive chain, a shared passage, and tiny and huge texts."""
    base = prose(150, "base")
    passage = prose(80, "passage")
    long_text = prose(60_000, "long")
    texts = [replace_words(base, 1 + n % 5, n) for n in range(120)] + [
        replace_words(base, 4, "x")
    ] * 20
    texts += [
        " ".join(words(400, "chain")[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [f"{passage} {prose(n, n)}" for n in range(3, 30)]
    # A subset with 80 of 100 shingles meets the similarity threshold; 79 of 100 does not.
    texts += [prose(104, "on"), prose(84, "on"), prose(104, "off"), prose(83, "off")]
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "a b c d",
        "A\tb\x0bc\r\nd",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 5, "x " * 500, long_text, replace_words(long_text, 100, "long")]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_with_no_false_positive_edges(docs):
    rows = make_edge_case_corpus()
    members_df, edges_df = jaccard_join(docs(rows), SimilarityConfig(tile=7))
    assert components(members_df) == brute_force.jaccard_components(rows)
    for left_id, right_id, jaccard in edges_df.collect():
        a, b = (brute_force.shingles(rows[doc_id][1]) for doc_id in (left_id, right_id))
        assert jaccard == pytest.approx(len(a & b) / len(a | b)) and jaccard >= 0.8


def test_components_are_correct_without_pivot_pairs(docs, monkeypatch):
    pivot_pairs = module._pivot_pairs
    monkeypatch.setattr(
        module, "_pivot_pairs", lambda *args: pivot_pairs(*args).limit(0)
    )
    rows = [(n, prose(3 + n % 9, n, vocabulary=22)) for n in range(150)]
    members_df, _ = jaccard_join(
        docs(rows), SimilarityConfig(n_words=1, percent=60, max_matches=3, tile=5)
    )
    expected = brute_force.jaccard_components(rows, n_words=1, percent=60)
    assert components(members_df) == expected
    assert 10 < len({component for _, component in expected.values()}) < 140


def test_every_link_returns_all_edges_between_distinct_shingle_sets(docs):
    rows = make_edge_case_corpus()
    id_by_shingles = {
        frozenset(brute_force.shingles(text)): doc_id for doc_id, text in reversed(rows)
    }
    expected = [
        sorted((id_by_shingles[a], id_by_shingles[b]))
        for a, b in combinations(id_by_shingles, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    members_df, edges_df = jaccard_join(docs(rows), every_link=True)
    assert sorted(sorted(edge[:2]) for edge in edges_df.collect()) == sorted(expected)
    assert components(members_df) == brute_force.jaccard_components(rows)


def test_large_near_duplicate_group_produces_few_edges_per_document(docs):
    base = prose(200, "base")
    members_df, edges_df = jaccard_join(
        docs([(n, replace_words(base, 1, n)) for n in range(1500)])
    )
    assert collect_sorted_rows(
        members_df.select("component_id", "component_size").distinct()
    ) == [(0, 1500)]
    assert edges_df.count() < 3 * 1500


def test_prefix_extends_over_rare_tokens_and_stops_before_frequent_tokens():
    assert (
        choose_min_prefix_matches(np.full(100, 2), least_overlap=80, max_matches=8) == 8
    )
    assert choose_min_prefix_matches(np.repeat([2, 50_000], [23, 77]), 80, 8) == 3
    assert choose_min_prefix_matches(np.repeat([2, 50_000], [21, 79]), 80, 8) == 1
    assert choose_min_prefix_matches(np.full(2, 2), least_overlap=2, max_matches=8) <= 2


def test_keeps_one_row_per_group_and_preserves_columns(docs):
    first, second = prose(100, 1), prose(100, 2)
    rows = [
        (5, first),
        (5, first),
        (9, replace_words(first, 1, 9)),
        (None, first),
        (5, prose(100, 3)),
    ]
    rows += [(None, second), (None, second), (1, None), (2, None)]
    deduped_df = drop_near_duplicates(docs(rows))
    assert deduped_df.columns == docs(rows).columns
    expected = [rows[0], rows[4], rows[5], (1, None), (2, None)]
    assert sorted(
        collect_sorted_rows(deduped_df.select("doc_id", "text")), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_empty_results(docs):
    assert all(result.isEmpty() for result in jaccard_join(docs([])))


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    members_df = jobs.near_duplicate_components(spark, sample_dir)
    assert components(members_df) == brute_force.jaccard_components(sample_texts)

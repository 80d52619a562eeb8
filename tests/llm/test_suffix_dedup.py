import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenantlens.llm import jobs
from tenantlens.llm.suffix_dedup import remove_repeated_passages, sort_suffixes
from tests.llm import brute_force
from tests.llm.texts import replace_words, prose


def collect_results(df):
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in df.collect()
    }


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes), st.integers(1, 30)
)
def test_suffixes_are_sorted_and_grouped_by_prefix(data, depth):
    data *= 2
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, is_group_start = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        curr != prev for prev, curr in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize(
    "window, crowded_from", [(50, 20_000), (50, 3), (7, 20), (1, 2)]
)
def test_removals_match_brute_force(docs, window, crowded_from):
    passage = prose(40, "passage")
    long_text = prose(15_000, "long")
    digits = "".join(random.Random(1).choices("0123456789", k=50))
    texts = [f"{prose(n, n)} {passage} {prose(9, -n)}" for n in range(25)]
    texts += [
        None,
        "",
        digits,
        f"<{digits}>",
        f"[{digits[:49]}]",
        digits[:25],
        digits[25:],
        digits * 2,
    ]
    texts += ["ab" * 400, "ba" * 30, "é" * 40, "ä" + "é" * 25, prose(30, "own") * 3]
    texts += [long_text, replace_words(long_text, 60, "long"), "x" + long_text[30_000:]]
    rows = list(zip(random.Random(0).sample(range(-20, 80), len(texts)), texts))
    cleaned_df = remove_repeated_passages(docs(rows), window, crowded_from=crowded_from)
    assert collect_results(cleaned_df) == brute_force.repeated_passages(rows, window)


@pytest.mark.parametrize("crowded_from", [2, 20_000])
def test_rows_with_same_id_are_not_deduplicated_and_null_ids_sort_last(
    docs, crowded_from
):
    first, second = prose(20, 1), prose(20, 2)
    rows = [(4, first), (4, first), (None, first), (None, second), (None, second)]
    cleaned_rows = remove_repeated_passages(
        docs(rows), crowded_from=crowded_from
    ).collect()
    actual = sorted(((row.doc_id, row.kept.decode()) for row in cleaned_rows), key=str)
    assert actual == sorted([*rows[:2], (None, ""), *rows[3:]], key=str)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, prose(50, 2))]])
def test_input_without_repeated_passages_is_unchanged(docs, rows):
    assert collect_results(
        remove_repeated_passages(docs(rows))
    ) == brute_force.repeated_passages(rows)


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.repeated_passages(sample_texts)
    for doc_id, *stats in jobs.repeated_passages(spark, sample_dir).collect():
        spans, kept_bytes = expected.pop(doc_id)
        n_removed_bytes = sum(length for _, length in spans)
        assert stats == [
            len(kept_bytes) + n_removed_bytes,
            n_removed_bytes,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
    assert not expected

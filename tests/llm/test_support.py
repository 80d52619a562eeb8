import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tenantlens.llm.support import arrays
from tenantlens.llm.support.arrays import Texts
from tenantlens.llm.support.blocks import BlockStore, unpack_totals
from tenantlens.llm.support.components import find_component_roots
from tenantlens.llm.support.frames import materialize
from tenantlens.llm.support.learning import (
    sample_labelled_docs,
    logistic,
    fit_platt_scaling,
)
from tenantlens.session import get_checkpoint_dir
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.texts import prose


def hash_words(texts):
    starts, lengths = texts.runs(~arrays.is_space(texts.data))
    return arrays.span_hashes(texts.data, starts, lengths), texts.owners(starts)


@given(
    st.lists(st.text("ab\0é \n\x0b\xa0", max_size=40), max_size=6), st.integers(1, 5)
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    hashes, doc_indices = arrays.ngram_hashes(*hash_words(Texts.of(column)), n)
    expected = [brute_force.shingles(text, n) for text in texts]
    assert [len(set(hashes[doc_indices == i])) for i in range(len(texts))] == list(
        map(len, expected)
    )
    assert len(set(hashes)) == len(set().union(*expected))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(hash_words(Texts.of(pa.array(variants)))[0])) == 100


def test_blocks_receive_global_key_counts(docs):
    rows = [(n, prose(30, n, vocabulary=200)) for n in range(40)]
    blocks = BlockStore(docs(rows, partitions=5), "doc_id", "text")

    def count_words(block):
        starts, lengths = block.texts.runs(~arrays.is_space(block.texts.data))
        return np.unique(
            arrays.span_hashes(block.texts.data, starts, lengths), return_counts=True
        )

    def emit_totals(block, responses):
        keys = count_words(block)[0].view(np.int64)
        totals = unpack_totals(responses).astype(np.int64)
        yield pa.record_batch({"key": keys, "total": totals})

    totals_df = blocks.answered(
        blocks.count_keys(count_words, 6), emit_totals, "key long, total long"
    ).distinct()
    expected = Counter(word for _, text in rows for word in text.split())
    assert sorted(row.total for row in totals_df.collect()) == sorted(expected.values())


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 30)),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    expected = {node: 100 for node in range(101, 164)} | {2: 1, 50: 10}
    expected |= dict.fromkeys(range(11, 30), 10)
    assert collect_sorted_rows(
        find_component_roots(frame("a long, b long", edges))
    ) == collect_sorted_rows(frame("node long, root long", list(expected.items())))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_labelled_sample_is_bounded_and_deduplicated_by_id(docs, frame):
    docs_df = docs([(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")])
    labels_df = frame(
        "doc_id long, mark int", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "mark", 10)
    ) == [(1, 1, "a"), (2, 0, "")]
    assert sample_labelled_docs(docs_df, labels_df, "mark", 1).count() == 1

    extra_labels_df = frame("doc_id long, mark int", [(n, 1) for n in range(100, 1000)])
    assert (
        sample_labelled_docs(
            docs_df, labels_df.union(extra_labels_df), "mark", 2
        ).count()
        == 2
    )

    multibyte_df = docs([(n, "é" * 5) for n in range(100, 200)])
    assert (
        sample_labelled_docs(
            multibyte_df, extra_labels_df, "mark", 50, max_bytes=79
        ).count()
        == 7
    )


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = rng.random(20_000) < logistic(3 * scores - 2)
    assert np.allclose(fit_platt_scaling(scores, labels), (3, -2), atol=0.15)
    assert fit_platt_scaling(np.empty(0), np.empty(0)) == (1, 0)

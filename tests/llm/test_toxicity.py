import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tenantlens.llm import jobs, term_weights
from tenantlens.llm.block_max import BlockMaxIndex, SparseRows
from tenantlens.llm.toxicity import (
    KnnConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests import builders
from tests.comparison import collect_sorted_rows
from tests.llm.texts import DOCUMENTS_SCHEMA, replace_words, prose

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used as toxic terms.
INSULTS = ["zorg", "wump", "skrit", "yax"]
RARE_WORDS = "quartz jinx vex"


def insulting(seed):
    return (
        f"{prose(60, seed, 40)} {' '.join(random.Random(seed).choices(INSULTS, k=3))}"
    )


EXAMPLES = [(n, insulting(n) if n % 5 == 0 else prose(60, n, 40)) for n in range(400)]
NEAR_DUPLICATES = [
    (n, f"{RARE_WORDS} {replace_words(insulting(-1), 1, n)}")
    for n in range(400, 600, 5)
]
UNLABELLED = [(n, "zorg") for n in range(1000, 1050)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n, _ in EXAMPLES + NEAR_DUPLICATES]
    docs_df = builders.frame(
        spark, DOCUMENTS_SCHEMA, EXAMPLES + NEAR_DUPLICATES + UNLABELLED
    )
    return train_toxicity_model(docs_df, builders.frame(spark, LABELS_SCHEMA, labels))


def to_sparse_rows(matrix):
    return SparseRows.of(*np.nonzero(matrix), matrix[np.nonzero(matrix)], len(matrix))


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_index_returns_exact_nearest_neighbours(k):
    rng = np.random.default_rng(0)
    term_probs = np.repeat([0.1, 0.002], [30, 300])
    matrix = (
        (rng.random((3000, 330)) < term_probs)
        * rng.integers(1, 6, (3000, 330)) ** 2
        / 25
    )
    queries = (rng.random((100, 330)) < term_probs) * rng.random((100, 330))
    index = BlockMaxIndex(to_sparse_rows(matrix), block_rows=16)
    query_ids, row_ids, actual_scores = index.nearest(to_sparse_rows(queries), k)
    for query_id, scores in enumerate((queries @ matrix.T).round(9)):
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert list(row_ids[query_ids == query_id]) == list(expected)
        assert np.allclose(actual_scores[query_ids == query_id], scores[expected])
    assert k > 10 or index.blocks_read < 0.8 * (
        index.blocks_read + index.blocks_skipped
    )


@pytest.mark.parametrize("emphasis", [0.0, 2.0])
def test_scores_and_evidence_match_dense_search_over_full_vocabulary(
    docs, frame, emphasis
):
    corpus = EXAMPLES + UNLABELLED
    labels = np.array([int(n % 5 == 0) for n, _ in EXAMPLES])
    labels_df = frame(
        LABELS_SCHEMA, [(n, int(label)) for n, label in enumerate(labels)]
    )
    config = KnnConfig(emphases=(emphasis,))
    model = train_toxicity_model(docs(corpus), labels_df, settings=config)
    doc_freq = Counter(word for _, text in corpus for word in set(text.split()))
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 1)

    def get_weight(word):
        toxic_doc_freq = (
            doc_freq[word] - 50 * (word == "zorg") if word in INSULTS else 0
        )
        idf = 1 + math.log((1 + len(corpus)) / (1 + max(doc_freq[word], 1)))
        return idf * (1 + emphasis * math.log(toxic_doc_freq / toxic_rate + 1))

    def vectorize(text):
        tfidf = {
            w: (1 + math.log(n)) * get_weight(w)
            for w, n in Counter(text.split()).items()
        }
        return np.array([tfidf.get(word, 0) for word in doc_freq]) / math.hypot(
            *tfidf.values()
        )

    queries = [
        insulting("a"),
        prose(60, "b", 40),
        f"{prose(9, 'c', 40)} unheard",
        EXAMPLES[7][1],
    ]
    vectors = np.array([vectorize(text) for _, text in EXAMPLES])
    scores_df = score_toxicity(docs(list(enumerate(queries))), model)
    for query, actual in zip(queries, sorted(scores_df.collect()), strict=True):
        cosines = (vectors @ vectorize(query)).round(9)
        nearest = np.argsort(-cosines, kind="stable")[: config.voters]
        prior, slope, intercept = model.calibration
        clean_votes, toxic_votes = prior + np.bincount(
            labels[nearest], cosines[nearest] ** 2, 2
        )
        odds = (toxic_votes / clean_votes) ** slope * math.exp(intercept)
        assert actual.score == pytest.approx(odds / (1 + odds))
        assert list(map(tuple, actual.evidence)) == [
            (n, labels[n], pytest.approx(cosines[n])) for n in nearest[:3]
        ]
    assert tuple(actual.evidence[0]) == (7, 0, 1.0)


def test_every_example_including_near_duplicates_is_its_own_nearest_neighbour(
    docs, model
):
    for row in score_toxicity(docs(EXAMPLES + NEAR_DUPLICATES), model).collect():
        assert (row.evidence[0].id, row.evidence[0].cosine) == (row.doc_id, 1.0)


def test_selects_emphasis_only_if_it_reduces_held_out_loss(docs, frame, model):
    assert model.emphasis > 0 and model.losses[model.emphasis] < model.losses[0]
    uncorrelated_labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n, _ in EXAMPLES])
    assert train_toxicity_model(docs(EXAMPLES), uncorrelated_labels_df).emphasis == 0


def test_detects_insults_in_any_position_or_format_without_false_positives(docs, model):
    toxic = [insulting(n) for n in range(700, 720)] + ["“ZORG”—Wump!! «yax»"]
    toxic.append(f"{prose(2000, 1, 40)} {' '.join(INSULTS * 30)}")
    clean = [prose(60, n, 40) for n in range(800, 820)] + [
        None,
        "",
        RARE_WORDS,
        "zorgful",
    ]
    clean.append(f"{prose(200_000, 2, 40)} zorg")
    docs_df = docs(list(enumerate(toxic + clean)))
    scores = dict(
        collect_sorted_rows(score_toxicity(docs_df, model).select("doc_id", "score"))
    )
    assert [round(scores[n]) for n in range(len(scores))] == [1] * len(toxic) + [
        0
    ] * len(clean)

    result_df = drop_toxic(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in result_df.collect()) == list(
        range(len(toxic), len(scores))
    )


def test_tolerates_incidental_insults_in_long_clean_texts(docs, frame):
    hard_negatives = [
        (n, f"{prose(300, n, 40)} {INSULTS[n % 4]}") for n in range(2001, 2100, 5)
    ]
    labels_df = frame(
        LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n, _ in EXAMPLES + hard_negatives]
    )
    model = train_toxicity_model(docs(EXAMPLES + hard_negatives), labels_df)
    assert (
        drop_toxic(
            docs([(1, f"{prose(300, 1, 40)} yax"), (2, insulting(2))]), model
        ).count()
        == 1
    )


def test_retains_rare_predictive_terms_despite_many_stronger_terms(docs, frame):
    def make_insults(group):
        # Synthetic terms, too short to be stemmed.
        return [f"x{100 * group + n:04}" for n in range(100)]

    groups = [group for group in range(60) for _ in range(8)] + [60] * 6
    texts = [
        " ".join(random.Random(n).sample(make_insults(group), 100))
        for n, group in enumerate(groups)
    ]
    texts += [prose(20, n, 40) for n in range(2000)]
    labels_df = frame(
        LABELS_SCHEMA, [(n, int(n < len(groups))) for n in range(len(texts))]
    )
    model = train_toxicity_model(docs(list(enumerate(texts))), labels_df)

    (actual,) = score_toxicity(docs([(1, " ".join(make_insults(60)))]), model).collect()
    assert len(model.vocabulary) >= 6100
    assert actual.score > 0.5 and [
        neighbour.label for neighbour in actual.evidence
    ] == [1, 1, 1]


def test_handles_null_ids_duplicate_rows_and_empty_input(docs, frame, model):
    actual = score_toxicity(
        docs([(None, "zorg"), (1, "zorg"), (1, "zorg")]), model
    ).collect()
    assert len(actual) == 3 and len({row.score for row in actual}) == 1
    assert (
        score_toxicity(docs([]), model).isEmpty()
        and drop_toxic(docs([]), model).isEmpty()
    )

    untrained_model = train_toxicity_model(docs([]), frame(LABELS_SCHEMA, []))
    assert drop_toxic(docs([(1, "zorg")]), untrained_model).count() == 1


def test_job_is_accurate_on_held_out_documents(held_out_accuracy):
    clean_accuracy, toxic_accuracy = held_out_accuracy(jobs.toxicity_scores, "toxic")
    assert clean_accuracy > 0.99 and toxic_accuracy > 0.9


def test_term_counts_are_independent_of_batch_size(monkeypatch):
    texts = pa.array(["", prose(500, "long"), "...", *map(insulting, range(20)), ""])
    vocabulary = np.sort(term_weights._count_term_hashes(texts)[1])[::2]

    def get_term_counts(column):
        rows = term_weights.count_terms(column, vocabulary)
        return rows.n_rows, sorted(zip(rows.owners, rows.terms, rows.values))

    expected = get_term_counts(texts)
    monkeypatch.setattr(term_weights, "_BYTES_AT_ONCE", 700)
    assert get_term_counts(texts) == expected and get_term_counts(texts[:0]) == (0, [])

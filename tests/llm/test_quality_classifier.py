import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tenantlens.llm import jobs
from tenantlens.llm.quality_classifier import (
    TrainingConfig,
    fit_ftrl,
    score_quality,
    train_quality_model,
)
from tests.comparison import collect_sorted_rows
from tests.llm.texts import prose, words

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(n_words, seed):
    """Generate synthetic low-quality text by uppercasing words and appending "!!" to each."""
    return " ".join(f"{word.upper()}!!" for word in words(n_words, seed))


def test_ftrl_matches_per_coordinate_updates_from_paper():
    config = TrainingConfig(hash_bits=3, epochs=1, l1=0.3)
    rng = np.random.default_rng(1)
    vectors = [(rng.choice(8, 3, replace=False), rng.random(3)) for _ in range(40)]
    labels = rng.integers(0, 2, 40)
    z, n = [0.0] * 9, [0.0] * 9

    def get_weight(i):
        if abs(z[i]) <= config.l1:
            return 0.0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return -(z[i] - math.copysign(config.l1, z[i])) / denominator

    for example in np.random.default_rng(0).permutation(40):
        entries = list(zip(*vectors[example]))
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in entries)))
            - labels[example]
        )
        for i, x in entries:
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i], n[i] = (
                z[i] + error * x - sigma * get_weight(i),
                n[i] + (error * x) ** 2,
            )
    actual = fit_ftrl(vectors, labels, config)
    assert actual == pytest.approx([get_weight(i) for i in range(9)])


def plain_features(text):
    """Map unhashed word and word-shape n-grams to the square root of their relative frequency."""

    def classify_byte(byte):
        character = "a" if byte >= 128 else chr(byte)
        return re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", character))
        )

    word_tokens = text.encode().split()
    counts = Counter(["intercept"])
    shapes = [
        (
            word != prev_word,
            *(classify_byte(word[pos]) for pos in (0, len(word) // 2, -1)),
        )
        for prev_word, word in pairwise([None, *word_tokens])
    ]
    for tokens in (word_tokens, shapes):
        counts.update([*zip(tokens), *pairwise(tokens)])
    features = {
        ngram: math.sqrt(count / counts.total()) for ngram, count in counts.items()
    }
    return features | {"intercept": 1.0}


def test_scores_match_unhashed_reference_model(docs, frame):
    texts = [
        f"{prose(6, n, 9)} {n}" if n % 2 else make_low_quality_text(5, n % 6)
        for n in range(24)
    ]
    vectors = list(map(plain_features, texts))
    ngram_ids = {ngram: n for n, ngram in enumerate(set().union(*vectors))}
    sparse = [
        (np.array([*map(ngram_ids.get, vec)]), np.array([*vec.values()]))
        for vec in vectors
    ]
    config = TrainingConfig(hash_bits=22)
    weights = fit_ftrl(sparse[:16], np.arange(16) % 2, config)
    expected = [
        1 / (1 + math.exp(-weights[indices] @ values)) for indices, values in sparse
    ]

    docs_df = docs(list(enumerate(texts)))
    labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(16)])
    scores_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, training=config)
    )
    assert [score for _, score in sorted(scores_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_separates_classes_by_word_order_alone(docs, frame):
    phrases = ["dog bites man " * 4, "man bites dog " * 4]
    rows = [(n, f"{prose(8, n)} {phrases[n % 2]}") for n in range(300)]
    labels_df = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(200)])
    model = train_quality_model(
        docs(rows), labels_df, training=TrainingConfig(shard_examples=70)
    )
    scores = score_quality(docs(rows[200:]), model).collect()
    assert all(round(score) == doc_id % 2 for doc_id, score in scores)


def test_score_depends_only_on_full_text(docs, frame):
    rows = [
        (n, prose(60, n) if n % 2 else make_low_quality_text(60, n)) for n in range(100)
    ]
    model = train_quality_model(
        docs(rows), frame(LABELS_SCHEMA, [(n, n % 2) for n in range(100)])
    )
    good_text = prose(30_000, "long")
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, good_text),
        (None, good_text),
        (4, good_text),
    ]
    edge_cases.append((5, f"{good_text} {make_low_quality_text(200_000, 5)}"))
    actual = collect_sorted_rows(score_quality(docs(edge_cases), model))
    scores = dict(actual)
    assert len(actual) == len(edge_cases) and len(set(actual)) == len(edge_cases) - 1
    assert 0 < scores[1] == scores[2] == scores[3] < 1
    assert scores[5] < 0.5 < scores[4] == scores[None]


def test_score_defaults_to_half_without_training_data(docs, frame):
    model = train_quality_model(docs([]), frame(LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_quality(docs([(1, "any text")]), model)) == [
        (1, 0.5)
    ]
    assert score_quality(docs([]), model).isEmpty()


def test_job_is_accurate_on_held_out_documents(held_out_accuracy):
    assert min(held_out_accuracy(jobs.quality_scores, "quality")) > 0.95

import math
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import chain, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from tenantlens.llm import jobs
from tenantlens.llm.language_id import (
    LanguageIdConfig,
    identify_languages,
    train_language_model,
)
from tests import builders
from tests.comparison import assert_rows

LABELLED_SCHEMA = "text string, lang string"
# Syllables for four synthetic test languages; the first two are related.
SYLLABLES = {
    "aa": "ka ki ko ta ti na ma".split(),
    "bb": "ka ki lo lu ra né ma".split(),
    "cc": "sch ung ber ein ßa öl".split(),
    "dd": "да не то ли ко कि".split(),
}
SETTINGS = LanguageIdConfig(max_order=3, buckets=2**22)


def generate_text(lang, n_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


EXAMPLES = [
    (generate_text(lang, 50, n), lang)
    for rank, lang in enumerate(SYLLABLES)
    for n in range(20 - 5 * rank)
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, (None, "aa"), ("", "bb"), (generate_text("cc", 500), None)]
    return train_language_model(
        builders.frame(spark, LABELLED_SCHEMA, rows).repartition(3), SETTINGS
    )


def predict_languages(docs, model, texts):
    return sorted(identify_languages(docs(list(enumerate(texts))), model).collect())


def ngrams(word):
    """Return the (context, character) 1- to 3-grams for each character and the end-of-word marker."""
    padded = f" {word} "
    return [
        [(padded[start:pos], padded[pos]) for start in range(pos, max(pos - 3, -1), -1)]
        for pos in range(1, len(padded))
    ]


@cache
def ngram_counts():
    counts = defaultdict(Counter)
    for example, lang in EXAMPLES:
        for context, character in chain(*chain(*map(ngrams, example.split()))):
            counts[lang, context][character] += 1
            counts["any", context][character] += 1
    return counts


def likelihoods(word):
    probs = np.ones(len(SYLLABLES))
    counts = ngram_counts()
    for (lang_index, lang), char_ngrams in product(enumerate(SYLLABLES), ngrams(word)):
        prob = counts["any", ""][char_ngrams[0][1]] / counts["any", ""].total()
        for context, character in char_ngrams:
            char_counts = counts[lang, context]
            prob = (char_counts[character] + 4 * prob) / (char_counts.total() + 4)
        probs[lang_index] *= prob
    return np.maximum(probs / probs.max(), 1e-4)


def reference_language_mixture(text):
    """Return the selected languages and their shares without hashing, batching or early stopping."""
    word_likelihoods = np.array(list(map(likelihoods, text.split())))

    def fit_mixture(languages):
        shares = np.isin(range(len(SYLLABLES)), languages) / len(languages)
        for _ in range(500):
            shares = (
                shares * word_likelihoods / (word_likelihoods @ shares)[:, None]
            ).mean(axis=0)
        return (
            np.log(word_likelihoods @ shares).sum()
            - 4 * len(languages) * math.log1p(len(word_likelihoods)),
            shares,
        )

    ranking = np.argsort(-fit_mixture(range(len(SYLLABLES)))[1])
    candidates = [fit_mixture(ranking[:size]) for size in range(1, len(ranking) + 1)]
    shares = max(candidates, key=lambda candidate: candidate[0])[1]
    return {lang: share for lang, share in zip(SYLLABLES, shares) if share}


def test_languages_and_shares_match_reference_implementation(docs, model):
    rng = random.Random(1)
    texts = [
        " ".join(
            generate_text(lang, rng.choice([1, 8, 60]), n)
            for lang in rng.sample([*SYLLABLES], k)
        )
        for n, k in enumerate([1, 2, 3, 4] * 8)
    ]
    predictions = predict_languages(docs, model, texts)
    for text, row in zip(texts, predictions):
        assert dict(row.languages) == pytest.approx(
            reference_language_mixture(text), abs=0.005
        )
        assert row.languages == sorted(
            row.languages, key=lambda language: -language.share
        )
        assert (
            row.lang_pred == row.languages[0].lang
            and 0 < row.score <= row.languages[0].share
        )
    assert {len(row.languages) for row in predictions} >= {1, 2, 3}


def test_estimates_shares_over_entire_long_text_and_ignores_loanwords(docs, model):
    mixed_text = f"{generate_text('aa', 60_000)} {generate_text('bb', 100_000)}\n{generate_text('dd', 40_000).upper()}"
    mixed_row, loanword_row = predict_languages(
        docs,
        model,
        [mixed_text, f"{generate_text('cc', 80)} «{generate_text('dd', 1)}»!"],
    )
    assert dict(mixed_row.languages) == pytest.approx(
        {"bb": 0.5, "aa": 0.3, "dd": 0.2}, abs=0.02
    )
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "bb",
        pytest.approx(0.5, abs=0.02),
    )
    assert (
        loanword_row.lang_pred,
        loanword_row.score,
        dict(loanword_row.languages),
    ) == ("cc", 1.0, {"cc": 1.0})


def test_handles_non_alphabetic_text_unknown_scripts_and_ambiguous_words(docs, model):
    non_alphabetic = [None, "", " \n", "12 + 3 = 15 😀", "́́ _"]
    *undetermined, unknown_script, ambiguous, long_word = predict_languages(
        docs, model, [*non_alphabetic, "日本語", "kaki", "schung" * 100_000]
    )
    assert [row[1:] for row in undetermined] == [("und", 0.0, [])] * len(non_alphabetic)
    assert (unknown_script.lang_pred, unknown_script.score) == ("aa", 0.25)
    assert ambiguous.lang_pred in ("aa", "bb") and 0.4 < ambiguous.score < 0.8
    assert long_word.lang_pred == "cc"


def test_handles_null_ids_duplicate_rows_and_empty_input(docs, model):
    df = docs([(None, "да"), ("x", "ung"), ("x", "ung")], "doc_id string, text string")
    predictions_df = identify_languages(df, model).select("doc_id", "lang_pred")
    assert_rows(predictions_df, (None, "dd"), ("x", "cc"), ("x", "cc"))
    assert identify_languages(docs([]), model).isEmpty()

    untrained = train_language_model(docs([("text", None)], LABELLED_SCHEMA))
    assert [row[1:] for row in predict_languages(docs, untrained, ["да"])] == [
        ("und", 0.0, [])
    ]


def test_rejects_more_labels_than_max_languages(docs):
    with pytest.raises(ValueError, match="more than 3"):
        train_language_model(
            docs(EXAMPLES, LABELLED_SCHEMA), LanguageIdConfig(max_languages=3)
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    predictions_df = jobs.document_languages(spark, sample_dir)
    assert (
        "Exchange" not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    metrics_df = (
        predictions_df.join(labelled_df, "doc_id")
        .groupBy("held_out")
        .agg(count("*"), avg(is_correct))
    )
    (_, n_train, _), (_, n_held_out, accuracy) = sorted(metrics_df.collect())
    assert n_train + n_held_out == labelled_df.count() and accuracy > 0.98

import random
import re
from collections import Counter

from tenantlens.llm import jobs
from tenantlens.llm.quality_rules import QualityLimits, apply_quality_rules
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.texts import prose

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_statistics_match_brute_force(docs):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<&>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    texts += [
        None,
        "a a a a",
        "a b c a b c",
        "x\nx\n \n \nx ",
        prose(100_000, 1, vocabulary=60),
    ]
    actual = collect_by_id(
        apply_quality_rules(
            docs([(n, text, None) for n, text in enumerate(texts)], SOURCE_DOCS_SCHEMA)
        )
    )
    assert [actual[n][1:6] for n in range(len(texts))] == list(
        map(brute_force.text_statistics, texts)
    )


def test_base_limits_at_boundary_values(docs):
    def make_repetitive_text(n_repeats):
        unique_words = [
            f"w{first}{second}" for first in "abcdefghij" for second in "abcdefghij"
        ]
        return " ".join(["again"] * n_repeats + unique_words[n_repeats:])

    texts = [
        prose(49, 1),
        prose(50, 2),
        make_repetitive_text(50),
        make_repetitive_text(51),
    ]
    result_df = apply_quality_rules(
        docs([(n, text, "a") for n, text in enumerate(texts)], SOURCE_DOCS_SCHEMA)
    )
    assert collect_sorted_rows(result_df.select("doc_id", "base_failed", "kept")) == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(docs):
    menu = prose(60, "menu")
    rows = [(n, f"Page {n} of  12\n{prose(60, n)}\n\n{menu}", "a") for n in range(3)]
    rows += [(3, f"PAGE 77 of 9\r\n{menu}\n{prose(25, 3)}", "a")]
    rows += [(n, f"{prose(60, n)}\n{menu}", None) for n in range(4, 7)]
    rows += [(n, prose(60, "copied"), "a") for n in range(7, 20)]
    limits = QualityLimits(max_line_documents=3, min_percent_left=30)
    actual = collect_by_id(apply_quality_rules(docs(rows, SOURCE_DOCS_SCHEMA), limits))

    assert actual[0].cleaned_text == prose(60, 0) + "\n" and actual[0].kept
    assert (actual[0].n_removed_lines, actual[0].n_removed_words) == (2, 64)
    assert (actual[3].base_failed, actual[3].depleted, actual[3].kept) == (
        False,
        True,
        False,
    )
    assert all(
        actual[n].kept and actual[n].cleaned_text == text for n, text, _ in rows[4:]
    )


def test_cleaned_document_must_retain_fifty_words_and_half_of_original(docs):
    sizes = [(50, 5), (49, 5), (60, 60), (59, 60)]
    rows = [
        (n, f"{prose(body, n)}\n{prose(menu, 'menu')}", "a")
        for n, (body, menu) in enumerate(sizes)
    ]
    result_df = apply_quality_rules(
        docs(rows, SOURCE_DOCS_SCHEMA), QualityLimits(max_line_documents=1)
    )
    assert collect_sorted_rows(result_df.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_short_line_removal_respects_optional_host_share_threshold(docs):
    rows = [(n, prose(60, n) + "\nthe end" * (n < 4), "a") for n in range(16)]
    for max_share, expected_removed in ((0.25, 0), (0.24, 4)):
        limits = QualityLimits(
            max_short_line_documents=1, max_short_line_share=max_share
        )
        result_df = apply_quality_rules(docs(rows, SOURCE_DOCS_SCHEMA), limits)
        assert (
            sum(row.n_removed_lines for row in result_df.collect()) == expected_removed
        )


def test_line_removal_is_independent_of_host_size(docs):
    passage = prose(60, "passage")
    menu = prose(4, "menu")
    short_line = prose(3, "short")
    texts = [f"{prose(10, n)}\n{passage}" for n in range(6)]
    texts += [f"{prose(60, n)}\n{menu}" for n in range(6, 12)]
    texts += [f"{prose(60, n)}\n{prose(20, 'quote')}" for n in range(12, 17)]
    texts += [f"{prose(60, n)}\n{short_line}" for n in range(17, 67)]
    texts += [f"{prose(60, n)}\nAll rights reserved" for n in range(67, 118)]
    rows = [(n, text, "hot") for n, text in enumerate(texts)]
    rows += [(200 + n, text, "small") for n, text in enumerate(texts)]
    rows += [(n, prose(8, n), "hot") for n in range(1000, 5000)]
    actual = collect_by_id(apply_quality_rules(docs(rows, SOURCE_DOCS_SCHEMA)))

    def get_verdicts(start):
        return [
            (actual[start + n].n_removed_words, actual[start + n].kept)
            for n in range(118)
        ]

    expected_long = [(60, False)] * 6 + [(4, True)] * 6 + [(0, True)] * 5
    assert (
        get_verdicts(0)
        == get_verdicts(200)
        == expected_long + [(0, True)] * 50 + [(3, True)] * 51
    )
    assert actual[0].cleaned_text == prose(10, 0)


def test_removals_and_verdicts_match_brute_force(docs):
    rng = random.Random(2)
    templates = [f"{prose(rng.choice([1, 2, 8, 30]), n)} {{}}" for n in range(150)] + [
        "",
        " ",
    ]

    def text():
        lines = (line.format(rng.randrange(99)) for line in rng.choices(templates, k=6))
        return "\n".join(line.upper() if rng.random() < 0.2 else line for line in lines)

    def line_key(line):
        return tuple(re.sub("[0-9]+", "0", line.lower()).split())

    pages = [(text(), rng.choice(["a", "a", "b", None])) for _ in range(200)]
    doc_freq = Counter(
        (host, key)
        for text, host in pages
        for key in {*map(line_key, text.split("\n"))}
    )
    rows = [(n, *page) for n, page in enumerate(pages + pages[:40])]
    limits = QualityLimits(max_line_documents=3, max_short_line_documents=5)
    actual = collect_by_id(apply_quality_rules(docs(rows, SOURCE_DOCS_SCHEMA), limits))
    for doc_id, text, host in rows:
        kept_lines = [
            line
            for line in text.split("\n")
            if not line_key(line)
            or doc_freq[host, line_key(line)] <= (5 if len(line_key(line)) <= 3 else 3)
        ]
        n_words, *_, n_repeats = brute_force.text_statistics(text)
        n_kept_words = len(" ".join(kept_lines).split())
        is_kept = 2 * n_repeats <= n_words <= 2 * n_kept_words and n_kept_words >= 50
        assert (actual[doc_id].cleaned_text, actual[doc_id].kept) == (
            "\n".join(kept_lines),
            is_kept,
        )
    assert {(row.kept, row.depleted) for row in actual.values()} > {
        (True, False),
        (False, True),
    }


def test_handles_null_ids_duplicate_rows_and_empty_input(docs):
    rows = [(None, prose(60, 1), None)] * 9 + [(1, None, None)]
    result_df = apply_quality_rules(docs(rows, SOURCE_DOCS_SCHEMA)).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(result_df) == [(None, True)] * 9 + [(1, False)]
    assert apply_quality_rules(docs([], SOURCE_DOCS_SCHEMA)).isEmpty()


def test_job_matches_brute_force_without_shuffling_text(
    cramped, sample_dir, sample_texts
):
    result_df = jobs.quality_verdicts(cramped, sample_dir)
    expected = {
        doc_id: brute_force.text_statistics(text) for doc_id, text in sample_texts
    }
    assert {
        doc_id: row[1:6] for doc_id, row in collect_by_id(result_df).items()
    } == expected
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in plan.partition("Join")[0] and "Python" not in plan

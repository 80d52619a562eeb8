"""All pages in these tests are synthetic, including the deliberately malformed ones."""

import html
import re
from collections import Counter
from itertools import count, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenantlens.llm import jobs
from tenantlens.llm.chain_crf import ChainCrf, compute_marginals
from tenantlens.llm.html_blocks import parse_page
from tenantlens.llm.html_extraction import extract_main_text, main_text, train_extractor
from tenantlens.llm.html_features import extract_block_features
from tenantlens.llm.page_layouts import generated_page, generate_pages
from tests.comparison import collect_sorted_rows
from tests.llm.layouts import (
    ARTICLE_LINES,
    FIRST,
    KNOWN_LAYOUTS,
    MENU,
    SECOND,
    UNSEEN_LAYOUTS,
)
from tests.llm.texts import prose

PAGES_SCHEMA = "page_id long, html string"
LABELLED_SCHEMA = f"{PAGES_SCHEMA}, main_text string"


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_pages(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c<br>d<p> e\n\tf&nbsp;</p>g", ["a bc d", "e f", "g"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2",
            ["<p> &amp; é😀 &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<div title="a>b">x<div>y</div>z</div></span></div>', ["x", "y", "z"]),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><button>d</button>e',
            ["be"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e", list("abcde")),
        ("<p>a<noscript><p>b</p></noscript>c<hr>d", ["ac", "d"]),
        ("<![if x]><p>a<![bogus[ ]]>b", ["ab"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<P CLASS=x/>a<svg/>b<SCRIPT>'<p>'</SCRIPT >c<!-->d</p/>e", ["abcd", "e"]),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
        *[
            ("a" + unclosed * 200_000, ["a"])
            for unclosed in ("<a ", "<!--", '<a b="', "</")
        ],
        ("", []),
    ],
    ids=count(),
)
def test_parses_page_into_visible_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_assigns_block_to_innermost_enclosing_element():
    blocks, elements = parse_page(
        "<div id=a> <ins id=b>x <i>y</i></ins> <p id=c><b id=d>x</b> <b id=e>y</b></p>"
        "<b id=f>x</b>y<hr><x-ad>z"
    )
    assert [elements[block.element].names for block in blocks] == [
        "b",
        "c",
        "a",
        "x-ad",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 6, 6, 6):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(0, 2, length)
        labellings = np.array(list(product((0, 1), repeat=length)))
        path_scores = labellings @ scores + transitions[
            edge_types[1:],
            labellings[:, :-1],
            labellings[:, 1:],
        ].sum(1)
        crf = ChainCrf(
            {str(n): score for n, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        decoded = crf.viterbi([[str(n), "unknown"] for n in range(length)], edge_types)
        assert decoded == labellings[path_scores.argmax()].tolist()

        probs = np.exp(path_scores) / np.exp(path_scores).sum()
        unary, pairwise = compute_marginals(
            np.tile(scores, 2), transitions[np.tile(edge_types, 2)], np.full(2, length)
        )
        assert unary == pytest.approx(np.tile(probs @ labellings, 2))
        zero_to_one_probs = probs @ (labellings[:, :-1] < labellings[:, 1:])
        assert pairwise[:, 0, 1] == pytest.approx(np.tile([0, *zero_to_one_probs], 2))


@pytest.mark.parametrize("layout", KNOWN_LAYOUTS)
def test_extracts_article_from_known_layouts(model, layout):
    assert (
        main_text(f"<html><body>{KNOWN_LAYOUTS[layout]}", model).split("\n")
        == ARTICLE_LINES
    )


def evaluate_extraction(model, pages):
    """Return the page-level exact match rate and the character-weighted precision and recall."""
    results = [(main_text(page, model), expected) for page, expected in pages]
    line_sets = [
        (set(text.split("\n")), set(expected.split("\n"))) for text, expected in results
    ]
    correct_chars = sum(
        len(line) for predicted, expected in line_sets for line in predicted & expected
    )
    predicted_chars, expected_chars = (
        sum(len(line) for lines in side for line in lines) for side in zip(*line_sets)
    )
    return (
        np.mean([text == expected for text, expected in results]),
        correct_chars / predicted_chars,
        correct_chars / expected_chars,
    )


def test_generalizes_to_unseen_layouts(model):
    pages = [(page, "\n".join(ARTICLE_LINES)) for page in UNSEEN_LAYOUTS.values()]
    exact_match, precision, recall = evaluate_extraction(model, pages)
    assert exact_match >= 0.7 and precision > 0.95 and recall > 0.95


def test_generalizes_to_held_out_generated_pages(model):
    exact_match, precision, recall = evaluate_extraction(
        model, [generated_page(10**7 + n) for n in range(500)]
    )
    assert exact_match > 0.75 and precision > 0.97 and recall > 0.97


def test_features_do_not_leak_label():
    feature_counts, n_blocks = Counter(), Counter()
    for page, expected in map(generated_page, range(300)):
        parsed, lines = parse_page(page), expected.split("\n")
        assert (
            "\n".join(block.text for block in parsed.blocks if block.text in lines)
            == expected
        )
        for block, features in zip(parsed.blocks, extract_block_features(parsed)[0]):
            n_blocks[block.text in lines] += 1
            feature_counts.update(
                (feature, block.text in lines) for feature in features
            )
    rate_diffs = [
        feature_counts[feature, 1] / n_blocks[1]
        - feature_counts[feature, 0] / n_blocks[0]
        for feature, _ in feature_counts
    ]
    assert max(map(abs, rate_diffs)) < 0.7


def test_keeps_links_and_boilerplate_phrases_inside_article_tag(model):
    page = f"<article><p>{FIRST}<div><ul><li><a href=/>Bake the cookies</a></ul></div></article>"
    assert main_text(page, model).split("\n") == [FIRST, "Bake the cookies"]


def test_boilerplate_only_page_returns_empty_text(model):
    page = f'<ul>{MENU}</ul><div class="ad">{FIRST}</div><footer>{SECOND}</footer>'
    assert main_text(page, model) == ""


def test_learns_unconventional_layout_from_labelled_pages(docs):
    def make_page(n):
        lines = [prose(3, (n, line)) for line in range(2 + n % 40)]
        cells = "".join(f"<tr><td>{line}" for line in lines)
        return (
            n,
            f"<p>{prose(40, n)}.</p><table>{cells}</table><p>{FIRST}</p>",
            "\n".join(lines),
        )

    train_df, test_df = (
        docs(list(map(make_page, page_ids)), LABELLED_SCHEMA)
        for page_ids in (range(50), range(50, 70))
    )
    extracted_df = extract_main_text(test_df, train_extractor(train_df))
    assert all(row.text == row.main_text for row in extracted_df.collect())


def test_handles_nulls_duplicates_large_pages_and_empty_input(docs, model):
    lines = [f"{prose(12, n)}." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    pages_df = docs(
        [(None, None, "old"), (1, "", None), *[(2, long_page, None)] * 2],
        f"{PAGES_SCHEMA}, text string",
    )
    extracted_df = extract_main_text(pages_df, model)
    assert extracted_df.columns == pages_df.columns
    expected = [(None, ""), (1, ""), *[(2, "\n".join(lines))] * 2]
    assert collect_sorted_rows(extracted_df.select("page_id", "text")) == expected

    assert extract_main_text(docs([], PAGES_SCHEMA), model).isEmpty()
    nested_divs = "".join(f"<div class={prose(1, n)}>" for n in range(20_000))
    assert (
        main_text(f"{nested_divs}<article><h1>Deep</h1><p>{FIRST}", model)
        == f"Deep\n{FIRST}"
    )


def test_extraction_is_learned_entirely_from_training_data(docs, model):
    page = f"<nav>{MENU}</nav><article>Text</article>"
    untrained = train_extractor(
        docs([(1, page, None), (2, None, "Text")], LABELLED_SCHEMA)
    )
    assert main_text(page, untrained) == "" and main_text(page, model) == "Text"

    menu = "Home\nNews\nAbout\nShop"
    assert (
        main_text(page, train_extractor(docs([(1, page, menu)] * 2, LABELLED_SCHEMA)))
        == menu
    )


def extract_article_text(sample_page):
    article = re.search("<article>(.*)</article>", sample_page, re.DOTALL)[1]
    blocks = (
        re.sub("<[^>]*>", " ", block) for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_sample_articles_without_semantic_markup(model, sample_dir):
    matches = [
        main_text(
            re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page), model
        )
        == extract_article_text(page)
        for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    ]
    assert np.mean(matches) > 0.95


def test_job_extracts_sample_articles(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        text = extract_article_text(page["html"])
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in jobs.page_main_texts(spark, sample_dir).collect()
    } == expected

"""Main text extraction using a linear-chain conditional random field (CRF) over leaf blocks.

Each block's features come from its text and its ancestors' tags and names. Viterbi decoding labels
all blocks of a page jointly, so a short line between two paragraphs is kept with them.

All weights are learned from labelled pages. ``page_layouts`` generates synthetic training pages,
which you can supplement or replace with your own labelled data.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tenantlens.llm.chain_crf import ChainCrf, train_chain_crf
from tenantlens.llm.html_blocks import parse_page
from tenantlens.llm.html_features import STEP_KINDS, extract_block_features
from tenantlens.llm.support.frames import Batches, map_batches, materialize

_BLOCKS_PER_CHAIN = 48
_CHAIN_SCHEMA = "features array<array<string>>, kinds array<long>, labels array<long>"


def train_extractor(
    labelled_df: DataFrame,
    html_col: str = "html",
    main_text_col: str = "main_text",
    max_pages: int = 6_000,
    max_chains: int = 8_000,
) -> ChainCrf:
    """Train the CRF on at most ``max_pages`` distinct pages, sampled by smallest hash.

    ``main_text_col`` holds each page's main text, one block per line. Rows with a null in either
    column are ignored. Long pages are split into chains of 48 blocks, and ``max_chains`` caps the
    total number of chains across all pages. A model trained on no pages extracts nothing.
    """
    examples = labelled_df.select(
        col(html_col).alias("html"), col(main_text_col).alias("known")
    )
    examples = examples.dropna().withColumn("draw", xxhash64("html", "known"))

    def build_chain_batches(batches: Batches) -> Batches:
        for batch in batches:
            pages = zip(batch["html"].to_pylist(), batch["known"].to_pylist())
            if chains := [
                chain for page in pages for chain in build_labelled_chains(*page)
            ]:
                yield pa.RecordBatch.from_pylist(chains)

    chains = map_batches(
        _bottom_k_sample(examples, max_pages), build_chain_batches, _CHAIN_SCHEMA
    )
    chains = materialize(
        chains.withColumn("draw", xxhash64("features", "kinds", "labels"))
    )
    sample = _bottom_k_sample(chains, max_chains).toArrow().sort_by("draw")
    return train_chain_crf(sample, len(STEP_KINDS))


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with each page's main text, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages with no main content produce an empty string. Blocks that score equally as main content
    and boilerplate are dropped. Pages are never truncated. All rows, including duplicates, and all
    other columns pass through unchanged, and empty input gives empty output. Requires no shuffle.
    """

    @arrow_udf("string")
    def main_text_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", model) for html in column], pa.string()
        )

    return pages.withColumn(text_col, main_text_udf(col(html_col)))


def main_text(html: str, model: ChainCrf) -> str:
    """Extract the main text from a single page."""
    page = parse_page(html)
    labels = model.viterbi(*extract_block_features(page))
    return "\n".join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def build_labelled_chains(html: str, reference_text: str) -> Iterator[dict]:
    """Yield a page's training chains. Blocks matching a line of ``reference_text`` get label 1."""
    page = parse_page(html)
    main_lines = set(reference_text.split("\n"))
    features, step_kinds = extract_block_features(page)
    labels = [int(block.text in main_lines) for block in page.blocks]
    for start in range(0, len(labels), _BLOCKS_PER_CHAIN):
        window = slice(start, start + _BLOCKS_PER_CHAIN)
        yield {
            "features": features[window],
            "kinds": step_kinds[window],
            "labels": labels[window],
        }


def _bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Return one row for each of the ``k`` smallest ``draw`` hashes, sorting only that column."""
    sampled_hashes = df.select("draw").distinct().orderBy("draw").limit(k)
    return df.join(broadcast(sampled_hashes), "draw", "left_semi").dropDuplicates(
        ["draw"]
    )

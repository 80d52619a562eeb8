"""Rule-based quality filters for repetition within a document and per-host boilerplate lines.

Boilerplate such as menus, licence lines and signatures is detected by its document frequency within
a host. These lines are removed, and documents with too little remaining text are rejected. Only
line hashes are shuffled; the texts are shuffled only if the cleaned text is selected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenantlens.llm.support.frames import pair_digest, materialize, text_or_empty
from tenantlens.operators.joins import lookup
from tenantlens.operators.sieve import possibly_in

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for document quality and per-host boilerplate detection."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Remove a line that appears in more than this many of a host's documents, whatever its size.
    max_line_documents: int = 5
    # Lines of up to short_line_words recur by chance, so they have a higher threshold. Optionally,
    # they must also exceed a share of the host's documents, to avoid false positives on large hosts.
    short_line_words: int = 3
    max_short_line_documents: int = 50
    max_short_line_share: float = 0.0
    # After boilerplate removal, a document must retain min_words and this percentage of its words.
    min_percent_left: int = 50


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return each input row's id, ``text_statistics``, quality flags and cleaned text.

    ``base_failed`` means the text is too short or too repetitive, ``depleted`` that too little
    remains after boilerplate removal (see ``n_removed_lines`` and ``n_removed_words``), and
    ``kept`` that neither applies. Line matching ignores case, spacing and numeric values. Identical
    texts within a host, including duplicate rows, count as one document; removing them is left to
    deduplication. A null text is treated as empty and fails, null hosts form their own group, and
    null ids are passed through. Other columns are ignored, and empty input produces empty output.
    """
    text = text_or_empty(text_col)
    keyed_df = docs.select(
        col(id_col).alias("id"),
        text.alias("text"),
        xxhash64(host_col).alias("host"),
        pair_digest(col(host_col), text).alias("document"),
    )
    stats_df = keyed_df.select(
        "id", "text", "document", inline(array(text_statistics("text")))
    )
    joined_df = lookup(
        stats_df, _find_lines_to_remove(_lines(keyed_df), limits), "document"
    )

    n_words = col("n_words")
    n_removed = coalesce("removed_words", lit(0))
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    n_remaining = n_words - n_removed
    depleted = (n_removed > 0) & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.min_percent_left * n_words)
    )
    return joined_df.select(
        col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        coalesce(array_size("removed_lines"), lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        _remove_lines(col("text"), col("removed_lines")).alias("cleaned_text"),
    )


def text_statistics(text_col: str) -> Column:
    """Return a struct of counts for each full text, splitting words on ASCII whitespace.

    The fields are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by trigrams that occur more than once.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text_col, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _eval_once(
                _word_ngrams(words), _count_words_in_duplicate_ngrams
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    non_blank_lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(_WORD))
    return _eval_once(
        _words(col(text_col)),
        lambda words: _eval_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Referencing it directly inside a lambda would re-evaluate it for every array element.
    """
    return transform(array(value), func)[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _indexes(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _word_ngrams(words: Column) -> Column:
    return transform(
        _indexes(size(words) - _WINDOW_WORDS + 1),
        lambda start: concat_ws(" ", *(words[start + i] for i in range(_WINDOW_WORDS))),
    )


def _count_words_in_duplicate_ngrams(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent, which avoids quadratic cost on long texts.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        duplicates = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.words == get(sorted_ngrams, i - 1).words)
            | (ngram.words == get(sorted_ngrams, i + 1).words),
        )
        return sort_array(duplicates.start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_ngrams = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        _eval_once(
            _eval_once(sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _lines(docs: DataFrame) -> DataFrame:
    lines_df = docs.select(
        "host", "document", posexplode(split("text", "\n")).alias("number", "raw")
    )
    words = _words(regexp_replace(lower("raw"), "[0-9]+", "0"))
    lines_df = lines_df.select("host", "document", "number", words.alias("words"))
    lines_df = lines_df.select(
        "host",
        "document",
        "number",
        xxhash64("host", "words").alias("line"),
        size("words").alias("n_words"),
    )
    return materialize(lines_df).filter(col("n_words") > 0)


def _find_lines_to_remove(lines_df: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    doc_count = count_distinct(xxhash64("document"))
    is_short = col("n_words") <= limits.short_line_words
    threshold = when(is_short, limits.max_short_line_documents).otherwise(
        limits.max_line_documents
    )
    frequent_df = lines_df.groupBy("host", "line", "n_words").agg(
        doc_count.alias("documents")
    )
    frequent_df = frequent_df.filter(col("documents") > threshold)
    if limits.max_short_line_share:
        host_threshold = (limits.max_short_line_share * doc_count).alias("by_chance")
        frequent_df = lookup(
            frequent_df, lines_df.groupBy("host").agg(host_threshold), "host"
        )
        frequent_df = frequent_df.filter(
            ~is_short | (col("documents") > col("by_chance"))
        )
    frequent_df = materialize(frequent_df.select("line"))

    boilerplate_df = possibly_in(lines_df, frequent_df, "line").join(
        frequent_df, "line", "left_semi"
    )
    return (
        boilerplate_df.select("document", "number", "n_words")
        .distinct()
        .groupBy("document")
        .agg(
            collect_list("number").alias("removed_lines"),
            F.sum("n_words").alias("removed_words"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        return transform(
            array_except(_indexes(size(lines)), line_numbers), lambda i: lines[i]
        )

    return when(line_numbers.isNull(), text).otherwise(
        array_join(_eval_once(split(text, "\n"), select_remaining), "\n")
    )

"""Rule-based URL filtering, falling back to two character language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score
is their per-character log-likelihood ratio, calibrated into a probability on examples held out
from both models. The models are stored as DataFrames, so they scale with the crawl.

Training labels come from the rules. The URL parts that rules match on are stripped first to prevent
label leakage; otherwise the models would only relearn the rules. Entire sites are held out for
calibration, so the probabilities reflect performance on unseen sites.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    avg,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    sort_array,
    struct,
    substr,
    substring_index,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from tenantlens.llm.support.frames import MAX_BROADCAST_ROWS, materialize, text_or_empty
from tenantlens.operators.joins import lookup

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
# Base probability of a character that the model has not seen in any context.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_EVERY = 5
_MIN_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """Blocks or allows the paths that start with ``path``, on ``host`` and all its subdomains."""

    host: str
    path: str
    block: bool


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_col: str = "page_id",
    url_col: str = "url",
    max_order: int = 5,
    min_context_count: int = 3,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and scores for each input row.

    The longest matching rule applies, and block rules win ties. URLs that match a rule are the
    training examples. Any other URL is blocked if its ``block_probability`` exceeds
    ``block_threshold``. A URL that is null or lacks ``://`` is allowed, with an empty host and path
    and null scores. URLs are never truncated and are deduplicated for training. Null ids are passed
    through, other columns are ignored, and empty input gives an empty result.
    """
    host, path, query = (
        regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    parsed = pages.select(
        col(id_col).alias("id"),
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    url = when(concat("host", "path", "query") != "", _strip_rule_parts(rules))
    with_rule = parsed.withColumns({"url": url, "rule": _longest_matching_rule(rules)})
    urls = with_rule.dropna(subset="url").select(
        "url", col("rule.block").alias("rejected")
    )
    scores = score_urls(urls, max_order, min_context_count)
    blocked = coalesce(
        "rule.block", col("block_probability") > block_threshold, lit(False)
    )
    return lookup(with_rule, scores, "url").select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        when(blocked, "block").otherwise("allow").alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def score_urls(
    urls: DataFrame, max_order: int = 5, min_context_count: int = 3
) -> DataFrame:
    """Return the per-character ``log_ratio`` and ``block_probability`` of each distinct ``url``.

    ``rejected`` is true or false for labelled URLs and null otherwise; a URL may have both labels.
    A URL's site is the last label of its host, and one in five sites is held out. Each character is
    predicted from up to ``max_order`` preceding characters; contexts seen fewer than
    ``min_context_count`` times back off to shorter ones. If either class is missing from the
    held-out examples, every probability is 0.5.
    """
    labelled = urls.withColumn("accepted", ~col("rejected")).groupBy("url")
    urls = materialize(labelled.agg(*(bool_or(name).alias(name) for name in _CLASSES)))
    site = substring_index(substring_index("url", "/", 1), ".", -1)
    split_hash = xxhash64(when(site != "", site).otherwise(col("url")))
    held_out = pmod(split_hash, lit(_CALIBRATION_EVERY)) == 0
    keyed = urls.withColumns({"key": unhex(md5("url")), "held_out": held_out})
    padded = concat(lit(_START * max_order), "url", lit(_END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ngrams = keyed.select(
        "key", *_CLASSES, "held_out", explode(ngram_array).alias("gram")
    )

    train_counts = (
        count_if(col(name) & ~col("held_out")).alias(name) for name in _CLASSES
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(count("*").alias("uses"), *train_counts)
    )
    ratios = materialize(_compute_log_ratios(counts, max_order, min_context_count))
    mean_ratios = (
        _join_log_ratios(ngrams, ratios).groupBy("key").agg(avg("ratio").alias("ratio"))
    )
    scored = materialize(keyed.join(mean_ratios, "key").drop("key"))

    slope, midpoint = _fit_calibration(scored.filter("held_out"))
    log_odds = slope * (col("ratio") - midpoint)
    return scored.select(
        "url",
        F.round("ratio", 9).alias("log_ratio"),
        F.round(1 / (1 + exp(-log_odds)), 9).alias("block_probability"),
    )


def _strip_rule_parts(rules: Sequence[UrlRule]) -> Column:
    """Return the URL without the trailing host labels and leading path segments used by rules."""
    labels = sorted(
        {re.escape(label) for rule in rules for label in rule.host.lower().split(".")}
    )
    max_labels = max((rule.host.count(".") + 1 for rule in rules), default=0)
    host = regexp_replace(
        "host", rf"(?:(?:^|\.)(?:{'|'.join(labels)})){{0,{max_labels}}}\z", ""
    )
    depths = (
        when(_matches_host(rule), len(re.findall("[^/]+", rule.path))) for rule in rules
    )
    depth = array_max(array(lit(0), *depths))
    path_prefix = call_function("substring_index", col("path"), lit("/"), depth + 1)
    return concat(host, substr("path", length(path_prefix) + 1), "query")


def _matches_host(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host.lower()}")


def _join_log_ratios(ngrams: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add ``ratio`` using a broadcast join for frequent n-grams and a shuffle join for the rest.

    Fewer than N n-grams can each exceed 1/N of all occurrences. This bounds the broadcast size and
    keeps hot keys out of the shuffle join.
    """
    is_frequent = (
        col("uses") * MAX_BROADCAST_ROWS > ratios.agg(F.sum("uses")).first()[0]
    )
    frequent = broadcast(ratios.filter(is_frequent))
    rare = ngrams.join(frequent, "gram", "left_anti").join(
        ratios.filter(~is_frequent), "gram"
    )
    return ngrams.join(frequent, "gram").unionByName(rare)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            _matches_host(rule) & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"), lit(rule.block).alias("block")
            ),
        )
        for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), not r.block, r))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, block: boolean>"))


def _compute_log_ratios(
    counts: DataFrame, max_order: int, min_context_count: int
) -> DataFrame:
    """Compute the rejected-to-accepted log ratio of P(last character | context) for each n-gram.

    Each order is interpolated with the next lower one using Witten-Bell smoothing: the more
    distinct characters follow a context, the more weight goes to the shorter context.
    """
    order = explode(sequence(lit(0), lit(max_order))).alias("order")
    suffixes = counts.select("*", order).withColumn(
        "ending", right("gram", col("order") + 1)
    )
    stats = suffixes.groupBy("ending", "order").agg(
        *(F.sum(name).alias(name) for name in _CLASSES)
    )

    context_window = Window.partitionBy(left("ending", "order"))
    for name in _CLASSES:
        total = F.sum(name).over(context_window)
        n_successors = count_if(col(name) > 0).over(context_window)
        has_min_count = total >= max(min_context_count, 1)
        step = struct(
            when(has_min_count, col(name) / (total + n_successors))
            .otherwise(0.0)
            .alias("own"),
            when(has_min_count, n_successors / (total + n_successors))
            .otherwise(1.0)
            .alias("escape"),
        )
        stats = stats.withColumn(name, step)

    def interpolate(name: str) -> Column:
        return aggregate(
            "steps",
            lit(_UNSEEN_CHAR_PROBABILITY),
            lambda acc, step: step[name].own + step[name].escape * acc,
        )

    return (
        lookup(suffixes.select("gram", "uses", "ending"), stats, "ending")
        .groupBy("gram", "uses")
        .agg(sort_array(collect_list(struct("order", *_CLASSES))).alias("steps"))
        .select(
            "gram",
            "uses",
            log(interpolate("rejected") / interpolate("accepted")).alias("ratio"),
        )
    )


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and midpoint for two Gaussians with equal priors and variance."""
    labels = array_compact(array(*(when(col(name), name) for name in _CLASSES)))
    by_label = held_out.select("ratio", explode(labels).alias("label")).groupBy("label")
    class_stats = by_label.agg(
        avg("ratio").alias("mean"), var_pop("ratio").alias("variance")
    )
    rows = sorted(class_stats.collect())
    if len(rows) < 2:
        return 0.0, 0.0
    accepted, rejected = rows
    variance = max((accepted.variance + rejected.variance) / 2, _MIN_VARIANCE)
    return (
        max(rejected.mean - accepted.mean, 0.0) / variance,
        (rejected.mean + accepted.mean) / 2,
    )

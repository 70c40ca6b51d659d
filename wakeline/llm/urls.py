"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Uses only DataFrame functions. Classification is map-side, apart from one join with the
host suffix statistics, which Spark broadcasts as long as they are small.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from wakeline.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from wakeline.llm.frames import store
from wakeline.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, pill sellers, advertising and link farms.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "track", "tracker"),
    *("backlinks", "spam", "warez"),
)

FEATURES = (
    *(
        "length",
        "host_length",
        "host_depth",
        "host_hyphens",
        "path_depth",
        "parameters",
        "digit_ratio",
        "entropy",
    ),
    *("suffix_urls", "suffix_block_rate"),
)

# Pseudo-count for smoothing each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


class UrlRule(NamedTuple):
    """A ``verdict`` for the URLs on a ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, per-suffix statistics of the labelled URLs, and the default block rate for unseen suffixes."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``. Empty for a null URL or one without ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is ``blocked`` if its host has a keyword. Drop URLs with no host."""
    host = extract_host(col("url"))
    blocked = arrays_overlap(split(host, "[^a-z]+"), lit(list(keywords)))
    return pages.where(host != "").select("url", blocked.alias("blocked"))


def fit_url_model(
    labelled_urls: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train on all rows with a ``url`` and a boolean ``blocked``. With no such rows, the model allows everything."""
    examples = labelled_urls.select(
        "url", col("blocked").cast("boolean").alias("label")
    ).dropna()
    counts = examples.groupBy(_host_suffix(extract_host(col("url"))).alias("suffix"))
    counts = store(
        counts.agg(count("*").alias("suffix_urls"), count_if("label").alias("blocked")),
        "suffixes",
    )
    num_urls, num_blocked = counts.agg(F.sum("suffix_urls"), F.sum("blocked")).first()
    block_rate = num_blocked / num_urls if num_urls else 0.0

    smoothed_rate = (col("blocked") + _PRIOR_URLS * block_rate) / (
        col("suffix_urls") + _PRIOR_URLS
    )
    suffix_stats = counts.select(
        "suffix", "suffix_urls", smoothed_rate.alias("suffix_block_rate")
    )
    trees = fit_boosted_trees(
        _with_features(examples, suffix_stats, block_rate), FEATURES, config
    )
    return UrlModel(trees, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, a ``block_score``, the matching ``rule`` and a ``verdict``.

    The longest matching rule applies, with ties broken by longer host, then input order. If none matches,
    ``rule`` is null and a score above ``threshold`` blocks the URL. Null or malformed URLs get an empty
    host and path, and are scored as is. Rows are classified independently, including duplicates.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    features = _with_features(
        pages.select(struct("*").alias("page"), "url"), model.suffixes, model.block_rate
    )
    scored = features.select(
        "page", "host", "path", model.trees.probability().alias("block_score")
    )

    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(
        rules[::-1], key=lambda rule: (len(rule.host + rule.path), len(rule.host))
    ):
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_struct).otherwise(matched_rule)
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], model_verdict),
        }
    )

    result_cols = classified.columns[1:]
    passthrough_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in result_cols
    ]
    return classified.select(*passthrough_cols, *result_cols)


def _host_suffix(host: Column) -> Column:
    return substring_index(regexp_replace(host, r":\d*$", ""), ".", -1)


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    """Add ``host``, ``path`` and the ``FEATURES`` columns derived from ``url``."""
    url = coalesce("url", lit(""))
    host = col("host")
    parsed = df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumn("suffix", _host_suffix(host))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return salted_join(parsed, suffix_stats, ["suffix"], "left").withColumns(
        {
            "length": F.length(url),
            "host_length": F.length(host),
            "host_depth": count_matches(host, r"[^.]+"),
            "host_hyphens": count_matches(host, "-"),
            "path_depth": count_matches(col("path"), "[^/]+"),
            "parameters": count_matches(
                regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"
            ),
            "digit_ratio": count_matches(url, "[0-9]")
            / greatest(F.length(url), lit(1)),
            "entropy": _entropy(url),
            "suffix_urls": coalesce("suffix_urls", lit(0)),
            "suffix_block_rate": coalesce("suffix_block_rate", lit(block_rate)),
        }
    )


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths in the sorted text as character counts."""
    runs = regexp_extract_all(
        array_join(sort_array(split(text, "")), ""), lit(r"(?s)(.)\1*+"), 0
    )
    weighted_sum = aggregate(
        runs, lit(0.0), lambda acc, run: acc + F.length(run) * log2(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - weighted_sum / length

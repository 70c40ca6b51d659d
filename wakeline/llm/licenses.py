"""License detection by exact match on the digest of normalized text.

Uses only DataFrame functions. Text is normalized, hashed, and hash-joined with the digests of known
licenses. This is done for the whole document and for each paragraph and line, since a notice is
usually embedded in longer text. Only matches are shuffled. A single changed word prevents a match,
and a license that is only mentioned within a sentence is not detected.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from wakeline.llm.frames import (
    ROW_KEY,
    make_literal_df,
    join_lookup,
    row_key,
    store,
    text_or_empty,
    with_joined_results,
)
from wakeline.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    EQUIVALENT_SPELLINGS,
    LICENSE_NAMES,
    NOTICE_TEMPLATES,
    LICENSE_TEXTS,
)

# The start of a line, including any comment markers and indentation.
_LINE_PREFIX_PATTERN = r"(?md)^[ \t#*/;%>!<-]*+"

# A copyright line, optionally followed by an "all rights reserved" line.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ :]*+(?:\(c\)|©|\d{4}|[\[<{]y)|©|\(c\) *+\d{4})[^\n]*+"
    r"(?:\n[ \t#*/;%>!<-]*+all rights reserved)?"
)

# A numbered or lettered list marker.
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-u]|[iv]{2,4})[.)](?=[ \t])"


def canonical_text(text: Column) -> Column:
    """Normalize text to lowercase alphanumerics with canonical spelling, dropping copyright lines and list markers."""
    return _join_lines(_normalize_lines(text))


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for common licenses (with and without titles) and their one-line notices."""
    names = make_literal_df(spark, [*_iter_license_names()], ["license", "name"])
    texts = make_literal_df(
        spark, [*LICENSE_TEXTS.items(), ALL_RIGHTS_RESERVED], ["license", "text"]
    )
    with_articles = array(
        *(concat(lit(article), "name") for article in ("", "a ", "the "))
    )
    name_variants = names.select("license", explode(with_articles).alias("name"))
    notices = array(
        *(format_string(template.format("%s"), "name") for template in NOTICE_TEMPLATES)
    )
    titled_texts = name_variants.join(texts, "license").select(
        "license", concat_ws("\n", "name", "text")
    )
    return texts.union(titled_texts).union(
        name_variants.select("license", explode(notices))
    )


def scan_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Add ``license`` (the whole-document match) and ``licenses`` (a sorted list of all matches) to ``docs``.

    ``known_licenses`` has ``license`` and ``text`` columns and may list several texts per license. Rows with a
    null or an empty normalized text are ignored. If a text maps to several names, ``licenses`` contains all of them
    and ``license`` is the one that sorts first. Unmatched documents, including empty ones, get null and an empty list.
    Duplicate rows get the same result.
    """
    normalized_licenses = (
        known_licenses.select("license", canonical_text(col("text")).alias("wording"))
        .dropna()
        .where("wording != ''")
    )
    license_digests = normalized_licenses.groupBy(_digest(col("wording"))).agg(
        collect_set("license").alias("names")
    )

    normalized_docs = docs.select(
        *row_key(), _normalize_lines(text_or_empty()).alias("plain")
    )
    parts = concat(array("plain"), split("plain", "\n\n"), split("plain", "\n"))
    parts = normalized_docs.select(
        *ROW_KEY, posexplode(array_distinct(parts)).alias("number", "part")
    )
    part_digests = parts.select(*ROW_KEY, "number", _digest(_join_lines(col("part"))))
    matches = (
        join_lookup(part_digests, license_digests, ["digest"])
        .withColumn("name", explode("names"))
        .groupBy(*ROW_KEY)
    )
    detected_licenses = matches.agg(
        F.min(when(col("number") == 0, col("name"))).alias("license"),
        sort_array(collect_set("name")).alias("licenses"),
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "license": match["license"],
            "licenses": coalesce(match["licenses"], array()),
        }

    return with_joined_results(
        docs, store(detected_licenses, "licenses"), build_output_columns
    )


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for spdx_id, names in LICENSE_NAMES.items():
        yield from ((spdx_id, name) for name in (spdx_id, *names))


def _normalize_lines(text: Column) -> Column:
    """Normalize text but keep line breaks, so a document can be normalized once and then split into parts."""
    stripped_text = regexp_replace(
        lower(text),
        f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "",
    )
    return _normalize_spelling(
        regexp_replace(stripped_text, r"[^\p{L}\p{N}&\n]+", ""), phrases=False
    )


def _join_lines(lines: Column) -> Column:
    """Join the output of ``_normalize_lines``, then normalize phrases, since they may span a line break."""
    return _normalize_spelling(replace(lines, lit("\n")), phrases=True)


def _normalize_spelling(text: Column, phrases: bool) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        if (" " in variant) == phrases:
            text = replace(
                text, lit(variant.replace(" ", "")), lit(canonical.replace(" ", ""))
            )
    return text


def _digest(text: Column) -> Column:
    return sha2(text, 256).alias("digest")

"""Predefined jobs that run each corpus operator on a folder's ``documents``, ``labels`` and ``pages`` tables.

Where a result can be expressed in plain SQL, the job is followed by a DuckDB reference query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    crc32,
    lit,
    percentile_approx,
    sha2,
    size,
)

from wakeline.llm import bpe
from wakeline.llm.exact_dedup import DigestIndex
from wakeline.llm.frames import ROW_KEY, join_row_results, join_lookup, row_key, store
from wakeline.llm.inputs import (
    limit_arrow_batches,
    read_documents,
    read_table,
    vocabulary_path,
)
from wakeline.llm.licenses import builtin_licenses, scan_licenses
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.near_dedup import mark_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from wakeline.llm.span_dedup import remove_repeated_spans, find_repeated_passages
from wakeline.llm.tokens import TextTokenizer
from wakeline.llm.toxicity import train_toxicity_model, score_toxicity
from wakeline.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from wakeline.runtime import new_scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one retained from each cluster."""
    return mark_near_duplicates(read_documents(spark, folder)).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    limit_arrow_batches(spark)
    vocabulary = bpe.Vocabulary.read(vocabulary_path(RANKS_FILE))
    return bpe.decode(
        bpe.encode(read_documents(spark, folder), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.format_token_ids(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. A third of the documents are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, folder)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    train_labels = (
        read_table(spark, folder, "labels")
        .where(~is_held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality score and filter results."""
    docs = read_documents(spark, folder)
    model = fit_quality_model(
        docs,
        read_table(spark, folder, "labels").selectExpr("doc_id", "quality AS label"),
    )
    return score_quality(docs, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality"
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, run) AS times
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS run FROM split)),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM windows WHERE times > 1) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a tree model trained on weak labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


URL_RULE_MATCHES_SQL = """
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
parsed AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM parts),
rules (domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each chunk's position and token checksum."""
    tokenizer = TextTokenizer(vocabulary_path(TOKENIZER_FILE))
    return pack_documents(
        read_documents(spark, folder), tokenizer, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incrementally with a new digest index, mapping each document to its retained copy.

    The lower half of the ids populates the index, and the rest is deduplicated against it. Null ids go in the
    second batch so that the smallest id for each text is retained. ``group_size`` counts rows from both batches.
    """
    docs = read_documents(spark, folder)
    doc_id = col("doc_id")
    median_id = lit(docs.agg(percentile_approx(doc_id, 0.5)).first()[0])
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    first_batch = index.add(docs.where(doc_id <= median_id))
    second_batch = index.add(docs.where((doc_id > median_id) | doc_id.isNull()))

    combined = store(
        first_batch.unionByName(second_batch).drop("group_size"), "judged-documents"
    )
    group_sizes = combined.groupBy("text_sha256").agg(count("*").alias("group_size"))
    return join_lookup(combined, group_sizes, ["text_sha256"]).select(
        *first_batch.columns
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes, returning per-document counts and a digest of the remainder.

    A 50-word passage can be shorter than 400 bytes, so ``n_passages`` and ``n_passage_bytes`` separately report
    repeated passages of at least 50 words, whether or not they were removed.
    """
    docs = read_documents(spark, folder)
    passages = find_repeated_passages(docs)
    span_stats = remove_repeated_spans(
        docs.select(*row_key(), "doc_id", "text")
    ).select(
        *ROW_KEY,
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    spans = coalesce("passages", array())
    passage_stats = {
        "n_passages": size(spans).cast("long"),
        "n_passage_bytes": aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
    }
    return (
        join_row_results(span_stats, passages, how="left")
        .withColumns(passage_stats)
        .drop(*ROW_KEY, "passages")
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line in the corpus."""
    return remove_repeated_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's whole-text license match, if any, and the licenses and notices it contains."""
    return scan_licenses(read_documents(spark, folder), builtin_licenses(spark)).select(
        "doc_id", "license", "licenses"
    )

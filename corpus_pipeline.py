"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory of the input tables.
All stages except the last preserve the input schema, updating ``n_chars`` where the text has changed.
Null texts are treated as empty, rows with a null id are processed like any other, and every stage
accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length, struct

from wakeline.functions.names import quote_all
from wakeline.llm.frames import store
from wakeline.llm.inputs import read_documents, read_table, vocabulary_path
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.llm.near_dedup import mark_near_duplicates
from wakeline.llm.packing import pack_documents
from wakeline.llm.quality import fit_quality_model, score_quality
from wakeline.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from wakeline.llm.span_dedup import PASSAGE_WORDS, remove_repeated_spans
from wakeline.llm.tokens import TextTokenizer

_NON_BLANK_TEXT_FILTER = r"text RLIKE '\\S'"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, fail the quality rules, or are rejected by a classifier trained on ``labels``."""
    model = fit_quality_model(
        docs,
        read_table(spark, sf_dir, "labels").selectExpr("doc_id", "quality AS label"),
    )
    return _apply_text_stage(docs, lambda df: score_quality(df, model).where("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents left blank."""
    return _apply_text_stage(
        docs, lambda df: remove_repeated_lines(df).where(_NON_BLANK_TEXT_FILTER)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return _apply_text_stage(docs, lambda df: mark_near_duplicates(df).where("kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte or 50-word spans, then drop documents left blank."""
    return _apply_text_stage(
        docs,
        lambda df: remove_repeated_spans(df, min_words=PASSAGE_WORDS).where(
            _NON_BLANK_TEXT_FILTER
        ),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a sequence."""
    return pack_documents(
        docs, TextTokenizer(vocabulary_path(TOKENIZER_FILE)), END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_spans),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result to the shared directory and reading it back."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), name)
    return df


def _apply_text_stage(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the ids and texts. Other columns are nested in a struct so they cannot be overwritten."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    passthrough_struct = struct(*quote_all(passthrough_cols)).alias("carried")
    output_cols = {
        name: F.col("carried")[name] if name in passthrough_cols else F.col(name)
        for name in docs.columns
    }
    if "n_chars" in output_cols:
        output_cols["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return transform(docs.select("doc_id", "text", passthrough_struct)).select(
        *(col.alias(name) for name, col in output_cols.items())
    )

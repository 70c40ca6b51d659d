"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from wakeline.runtime import create_local_df

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_id",
    "_row_id",
    "_result",
    "_lines",
    "_data",
    "label",
    "digest",
    "count",
    "length",
    "a.b",
)


def make_corpus_df(spark, docs):
    """Build a corpus from (id, text) pairs, plus ``CONFLICTING_COLUMN_NAMES`` columns that each hold their own name."""
    df = create_local_df(spark, docs, "doc_id bigint, text string")
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_checked_rows(result_df):
    """Collect the rows, asserting that the extra columns added by ``make_corpus_df`` are unchanged."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def collect_by_doc_id(result_df):
    return {row.doc_id: row for row in collect_checked_rows(result_df)}


def random_words(seed, count):
    rng = random.Random(seed)
    syllables = (
        "ba",
        "do",
        "fé",
        "gu",
        "ki",
        "lo",
        "mü",
        "na",
        "pe",
        "ra",
        "si",
        "tu",
        "ve",
        "zo",
    )
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed, word_count):
    return " ".join(random_words(seed, word_count))

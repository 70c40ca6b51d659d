import random

import pytest
from pyspark.sql.functions import arrays_overlap, col, flatten, length, transform

from tests.llm.brute_force import edit_distance, without_repeated_lines
from tests.llm.corpus import (
    collect_by_doc_id,
    make_corpus_df,
    random_text,
    collect_checked_rows,
)
from tests.support.rows import assert_rows_equal
from wakeline.llm import edit_distance as expressions
from wakeline.llm.line_dedup import remove_repeated_lines
from wakeline.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("no_python_tasks")

ALPHABET = "abcdé😀 "


def apply_random_edits(rng, text, edits):
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_strings_share_blocking_keys_and_have_exact_edit_distance(spark, edits):
    rng = random.Random(edits)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(600)]
    pairs_df = create_local_df(
        spark,
        [(text, apply_random_edits(rng, text, rng.randrange(6))) for text in texts],
        "a string, b string",
    )
    a, b = col("a"), col("b")
    pairs_df = pairs_df.withColumns(
        {"left": expressions.code_points(a), "right": expressions.code_points(b)}
    )
    left, right = col("left"), col("right")
    index_keys = expressions.index_keys(
        a, length(a), expressions.segment_width(length(a), edits), edits
    )
    widths = expressions.probe_widths(length(b), edits)
    probe_keys = flatten(
        transform(
            widths, lambda width: expressions.probe_keys(b, length(b), width, edits)
        )
    )
    alphabet_keys = expressions.alphabet_partition_keys(
        left, edits
    ), expressions.alphabet_partition_keys(right, edits)
    candidate_filter = arrays_overlap(index_keys, probe_keys) & arrays_overlap(
        *alphabet_keys
    )
    candidate_filter &= expressions.may_be_within_distance(
        *map(expressions.pair_parities, (left, right)), length(a) - length(b), edits
    )

    result_df = pairs_df.select(
        a, b, expressions.banded_distance(left, right, edits), candidate_filter
    )
    for text_a, text_b, banded_distance, is_candidate in result_df.collect():
        distance = edit_distance(text_a, text_b)
        assert banded_distance == (distance if distance <= edits else None)
        assert (
            is_candidate or distance > edits or min(len(text_a), len(text_b)) <= edits
        )


@pytest.mark.parametrize("edits, tile_lines", [(2, 500), (3, 2)])
def test_line_dedup_matches_brute_force(spark, edits, tile_lines):
    rng = random.Random(edits)
    base_lines = [random_text(seed, 2 + seed % 5) for seed in range(12)]
    docs = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randrange(7))
                for _ in range(6)
            ),
        )
        for doc_id in rng.sample(range(1000), 50)
    ]

    rows = collect_by_doc_id(
        remove_repeated_lines(make_corpus_df(spark, docs), edits, 10, 16, tile_lines)
    )

    assert {doc_id: row.text for doc_id, row in rows.items()} == without_repeated_lines(
        docs, edits, 10, 16
    )


def test_short_lines_are_deduplicated_by_exact_match_only(spark):
    docs = [(doc_id, f"Home\nPage {doc_id}\n \n|") for doc_id in range(60)]

    rows = collect_checked_rows(remove_repeated_lines(make_corpus_df(spark, docs)))

    assert_rows_equal(
        [(row.doc_id, row.text, row.n_removed_lines) for row in rows],
        [(*docs[0], 0), *((doc_id, f"Page {doc_id}\n ", 2) for doc_id in range(1, 60))],
    )


def test_edge_case_rows_keep_expected_lines(spark):
    shared_line = random_text(1, 10)
    other_line = random_text(2, 10)
    long_line = random_text(3, 30_000)
    blank_line = " " * 30
    docs = [
        (1, None),
        (2, ""),
        (None, shared_line),
        (3, f"{shared_line}\n{blank_line}\nok\n{blank_line}\nok\n"),
        (4, other_line),
        (4, other_line),
    ]
    docs += [
        (5, f"{long_line}\n!{long_line[:-1]}\n!!!{long_line}"),
        (6, "\n".join([shared_line] * 20_000)),
    ]

    rows = collect_checked_rows(remove_repeated_lines(make_corpus_df(spark, docs)))

    assert_rows_equal(
        [(row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in rows],
        [
            *(
                (1, "", 0, 0),
                (2, "", 0, 0),
                (None, "", 1, 1),
                (4, other_line, 1, 0),
                (4, other_line, 1, 0),
            ),
            (3, f"{shared_line}\n{blank_line}\nok\n{blank_line}\n", 6, 1),
            *((5, f"{long_line}\n!!!{long_line}", 3, 1), (6, "", 20_000, 20_000)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_lines(make_corpus_df(spark, []))
        .select("n_lines", "n_removed_lines")
        .isEmpty()
    )

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_corpus_df, random_text, collect_checked_rows
from tests.support.rows import assert_rows_equal
from wakeline.llm import bpe
from wakeline.llm.inputs import vocabulary_path
from wakeline.llm.queries import RANKS_FILE
from wakeline.runtime import create_local_df

EDGE_CASE_FRAGMENTS = [
    *"als'e1!.é中😀\0\n\t\v\x1c\x85\xa0\u2003",
    " ",
    "  ",
    "'ll",
    "the",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(vocabulary_path(RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(deadline=None, database=None, max_examples=500)
@given(text=EDGE_CASE_TEXTS, size=st.integers(1, 20), overlap=st.integers(0, 10))
def test_merged_chunk_boundaries_match_single_scan(vocabulary, text, size, overlap):
    chunk_boundaries = [
        vocabulary.boundaries(text[start : start + size + overlap]) + start
        for start in range(0, len(text), size)
    ]
    assert (
        bpe.merge_chunk_boundaries(text, chunk_boundaries, vocabulary.pattern)
        == vocabulary.boundaries(text).tolist()
    )


@settings(deadline=None, database=None)
@given(text=EDGE_CASE_TEXTS)
def test_bpe_merges_match_tiktoken(vocabulary, library, text):
    assert vocabulary.encode([vocabulary.pattern.findall(text)]).to_pylist() == [
        library.encode_ordinary(text)
    ]


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(32_768, 256), (50, 12)])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library, chunk_chars, overlap_chars
):
    docs = [
        (1, None),
        (2, ""),
        (None, random_text(1, 40)),
        (3, random_text(2, 40)),
        (3, random_text(2, 40)),
        (3, random_text(3, 40)),
    ]
    docs += [
        (4, random_text(4, 20_000)),
        (5, "ab" * 20_000 + " " * 500 + "we'll"),
        (6, "<|endoftext|> 😀\0"),
    ]

    encoded_df = bpe.encode(
        make_corpus_df(spark, docs), vocabulary, chunk_chars, overlap_chars
    )

    assert_rows_equal(
        [
            (row.doc_id, tuple(row.ids), row.decoded)
            for row in collect_checked_rows(bpe.decode(encoded_df, vocabulary))
        ],
        [
            (doc_id, tuple(library.encode_ordinary(text or "")), (text or "").encode())
            for doc_id, text in docs
        ],
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, vocabulary, library):
    # The invalid byte is synthetic test data.
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert bpe.encode(docs_df, vocabulary).first().ids == library.encode_ordinary(
        "a\ufffdb"
    )


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    id_lists = [[vocabulary.ranks[b"\xc3"]], [], None, [0, None], [0, 10**6], [-1]]
    decoded_df = bpe.decode(
        create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(make_corpus_df(spark, []), vocabulary), vocabulary)
        .select("ids", "decoded")
        .isEmpty()
    )

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import first_fit, sequence_lengths
from tests.llm.corpus import make_corpus_df, random_text
from tests.llm.test_bpe import EDGE_CASE_TEXTS
from tests.support.rows import assert_rows_equal
from wakeline.llm.inputs import vocabulary_path
from wakeline.llm.packing import CapacityTree, assemble_sequences, pack_documents
from wakeline.llm.queries import TOKENIZER_FILE
from wakeline.llm.tokens import ID_TYPE, TextTokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer(vocabulary_path(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def unpacked(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1))
def test_capacity_tree_matches_first_fit(sizes):
    tree = CapacityTree(len(sizes), 20)
    assert [tree.place(size) for size in sizes] == first_fit(sizes, 20)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=3))
def test_per_word_tokenization_matches_reference_tokenizer(tokenizer, ids_of, texts):
    assert [*map(unpacked, tokenizer.packed_ids(pa.array(texts, pa.string())))] == [
        *map(ids_of, texts)
    ]


def test_each_token_of_edge_case_rows_is_packed_exactly_once(spark, tokenizer, ids_of):
    docs = [
        (1, None),
        (2, ""),
        (None, random_text(1, 40)),
        (3, random_text(2, 9)),
        (3, random_text(2, 9)),
        (4, random_text(3, 50_000)),
    ]
    docs += [(5, " a" * 63), (6, "<|endoftext|> x <|endoftext|>")]

    pieces = pack_documents(
        make_corpus_df(spark, docs),
        tokenizer,
        1,
        sequence_length=64,
        group_bytes=50_000,
    ).collect()

    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in docs]
    assert_rows_equal(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, *unpacked(piece.ids))
            for piece in pieces
        ],
        [
            (doc_id, start, len(ids), *ids[start : start + 64])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 64)
        ],
    )
    assert all(piece.length == len(unpacked(piece.ids)) for piece in pieces)
    assert max(sequence_lengths(pieces)) == 64


def test_packing_is_efficient_and_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(1)
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, random_text(doc_id, int(rng.expovariate(1 / 25))))
            for doc_id in range(1500)
        ],
    )

    pieces, repartitioned_pieces = (
        pack_documents(df, tokenizer, 1, 256, 80_000).collect()
        for df in (docs_df, docs_df.repartition(5))
    )

    assert_rows_equal(pieces, repartitioned_pieces)
    assert np.mean(sequence_lengths(pieces)) > 0.99 * 256


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, ids_of
):
    (a,) = ids_of(" a")
    pieces_df = pack_documents(
        make_corpus_df(spark, [(1, " a" * 5), (2, " a" * 3), (3, "")]),
        tokenizer,
        1,
        sequence_length=8,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, sequence_length=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert [unpacked(row.ids) for row in sequences] == [
        [a, a, a, a, a, 1, 1, 7],
        [a, a, a, 1],
    ]
    assert [row.offsets for row in sequences] == [[0, 6], [0]]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert assemble_sequences(
        pack_documents(make_corpus_df(spark, []), tokenizer, 1), pad_id=0
    ).isEmpty()

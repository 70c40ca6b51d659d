"""Tokenize text with a ``tokenizers`` file, deduplicating words to avoid encoding them repeatedly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wakeline.llm.arrays import (
    bounded_slices,
    byte_lengths,
    concat_bytes,
    counts_to_offsets,
)

# Token ids are packed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Large enough that most words in a batch are duplicates. A batch needs about ten times its size in memory.
BATCH_BYTES = 13 * 1024**2

_BYTES_PER_CALL = 8 * 1024

# Words matching this pattern produce the same tokens whether encoded alone or concatenated with each other.
_CHAINABLE_PATTERN = r"^[ \n][^\s\p{Z}\x0B\x85]+$"


class TextTokenizer:
    """Encodes text with a tokenizer loaded from a JSON file. Special tokens are neither added nor recognised."""

    def __init__(self, path: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), [len(token) for token in vocabulary]
        ).astype(int)

    def packed_ids(self, texts: pa.StringArray) -> list[bytes]:
        """Return each text's token ids packed as ``ID_TYPE``. Byte-level tokenizers encode each distinct word once."""
        if not self._by_word:
            return [self._encode(text) for text in texts.to_pylist()]
        data = concat_bytes(texts)
        text_starts = counts_to_offsets(byte_lengths(texts))
        is_boundary = _guaranteed_boundary_mask(np.frombuffer(data, np.uint8))
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        words = _cut(data, word_starts).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.string())).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts).astype(np.int32), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode(self, text: str) -> bytes:
        # Set on every call because the setting is lost when the tokenizer is serialized to a worker.
        self._tokenizer.encode_special_tokens = True
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's packed token ids.

        Most words are concatenated to reduce tokenizer calls, and the output is split by each word's byte length.
        """
        can_concat = pc.match_substring_regex(words, _CHAINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~can_concat, kind="stable")
        n_concat = can_concat.sum()
        words, sizes = words.take(order), byte_lengths(words)[order]
        chunks = (
            concat_bytes(words[rows]).decode()
            for rows in bounded_slices(sizes[:n_concat], _BYTES_PER_CALL)
        )
        packed = b"".join(map(self._encode, [*chunks, *words[n_concat:].to_pylist()]))
        token_starts = counts_to_offsets(
            self._token_bytes[np.frombuffer(packed, ID_TYPE)]
        )
        return _cut(
            packed,
            np.searchsorted(token_starts, counts_to_offsets(sizes)) * ID_TYPE.itemsize,
        ).take(np.argsort(order))


def _guaranteed_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, of where the byte-level pre-tokenizer always splits.

    It splits between an ASCII letter and an ASCII non-letter, and before a run of spaces or newlines.
    Outside ASCII, only characters with lead byte C2 or E1 to E3 can be whitespace.
    """
    padded = np.pad(data, (3, 1))
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    is_letter = _in_range(padded | 0x20, ord("a"), ord("z"))
    after_non_space = _in_range(prev1, ord("!"), ord("~")) | _in_range(
        prev2, 0xC3, 0xDF
    )
    after_non_space |= (prev3 == 0xE0) | _in_range(prev3, 0xE4, 0xEF)
    return is_letter[2:-1] & ~is_letter[3:] & (current < 0x80) | after_non_space & (
        (current == 0x20) | (current == 0x0A)
    )


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)


def _cut(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

"""Brute-force reference implementations of the corpus operators. Documents are (id, text) pairs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_shingles(text, length=5):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    )


def min_node_by_component(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def near_duplicate_classes(docs, threshold=0.8):
    """Map each document id to the smallest id in its near-duplicate cluster."""
    shingles = {doc_id: count_shingles(text) for doc_id, text in docs}
    shingle_sets = {doc_id: frozenset(counts) for doc_id, counts in shingles.items()}

    def weighted_jaccard(a, b):
        intersection = sum(
            min(shingles[a][shingle], shingles[b][shingle])
            for shingle in shingle_sets[a] & shingle_sets[b]
        )
        return intersection and intersection / (
            shingles[a].total() + shingles[b].total() - intersection
        )

    return min_node_by_component(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if weighted_jaccard(*pair) >= threshold
        ],
    )


def without_repeated_spans(docs, window):
    """Return each document's id, removed (start, end) spans, and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(data[i : i + window])
        for _, data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def find_repeated_passages(docs, window):
    """Return, for each document, the (start, end) byte spans covered by repeated ``window``-word n-grams."""
    matches_per_doc = [
        list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        for _, text in docs
    ]
    words_per_doc = [[match[0] for match in matches] for matches in matches_per_doc]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for matches, ngrams in zip(matches_per_doc, ngrams_per_doc):
        mask = bytearray(len(matches))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + window] = b"\1" * window
        word_spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            [
                (matches[start].start(), matches[end - 1].end())
                for start, end in word_spans
            ]
        )
    return results


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def without_repeated_lines(docs, max_edits, min_chars, min_fuzzy_chars):
    """Map each document id to its text after exact and fuzzy line deduplication."""

    def is_duplicate(line, other):
        allow_fuzzy = (
            min(len(line), len(other)) >= min_fuzzy_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or allow_fuzzy and edit_distance(line, other) <= max_edits

    seen_lines, kept_lines = set(), defaultdict(list)
    for doc_id, text in sorted(docs):
        for line in text.split("\n"):
            if len(line) < min_chars or not split_words(line):
                kept_lines[doc_id].append(line)
                continue
            if not any(is_duplicate(line, other) for other in seen_lines):
                kept_lines[doc_id].append(line)
            seen_lines.add(line)
    return {doc_id: "\n".join(kept_lines[doc_id]) for doc_id, _ in docs}


def first_fit(sizes, capacity):
    """Return the (bin, offset) of each item under first-fit bin packing."""
    bin_loads, placements = [], []
    for size in sizes:
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + size <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_pieces in groupby(sorted_pieces, lambda row: row.sequence_id):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths

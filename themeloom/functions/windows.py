"""Sliding-window term co-occurrence counts for one Arrow batch of texts.

A window is ``window_size`` consecutive terms; a shorter text, even an empty one, counts as one
window. Windows are never materialised: each term has a bitmap with one bit per window, and a
pair's co-occurrence count is the popcount of the bitwise AND of its two bitmaps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from themeloom.functions.arrays import index_in, split_tokens

# Number of 64-bit bitmap words compared per chunk, across all pairs.
WORDS_AT_ONCE = 2_000_000


class _Spans(NamedTuple):
    """The term index and the first and last containing window of each occurrence, in text order."""

    term: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def between(self, start: int, end: int) -> "_Spans":
        """Clip the spans to windows ``start`` through ``end`` and reindex those windows from 0."""
        overlapping = slice(
            np.searchsorted(self.last, start), np.searchsorted(self.first, end, "right")
        )
        first = np.maximum(self.first[overlapping], start)
        last = np.minimum(self.last[overlapping], end)
        return _Spans(self.term[overlapping], first - start, last - start)

    def bitmaps(self, num_terms: int, num_words: int) -> np.ndarray:
        """Build a bitmap of 64-bit words per term, with a bit set for each window containing it."""
        bitmaps = np.zeros((num_terms, num_words), dtype=np.uint64)
        ones = ~np.uint64(0)
        term_ids, first, last = self
        while len(term_ids):
            word_indices = first // 64
            end = np.minimum(last, first | 63)
            start_mask = ones << (first % 64).astype(np.uint64)
            end_mask = ones >> (63 - end % 64).astype(np.uint64)
            np.bitwise_or.at(
                bitmaps.ravel(),
                term_ids * num_words + word_indices,
                start_mask & end_mask,
            )
            has_more = end < last
            term_ids = term_ids[has_more]
            first = end[has_more] + 1
            last = last[has_more]
        return bitmaps


def _find_spans(
    texts: pa.Array, vocabulary: pa.Array, window_size: int
) -> tuple[_Spans, int]:
    tokens = split_tokens(texts)
    lengths = np.bincount(tokens.owner, minlength=tokens.texts)
    window_counts = np.maximum(lengths - window_size + 1, 1)
    term_ids = index_in(tokens.values, vocabulary)
    matched_indices = np.flatnonzero(term_ids >= 0)
    text_indices = tokens.owner[matched_indices]
    positions = matched_indices - (lengths.cumsum() - lengths)[text_indices]
    window_offsets = (window_counts.cumsum() - window_counts)[text_indices]
    first = window_offsets + np.maximum(positions - window_size + 1, 0)
    last = window_offsets + np.minimum(positions, window_counts[text_indices] - 1)
    return _Spans(term_ids[matched_indices], first, last), int(window_counts.sum())


def count_cooccurrences(
    texts: pa.Array, vocabulary: pa.Array, pairs: np.ndarray, window_size: int
) -> tuple[np.ndarray, int]:
    """Return the co-occurrence count per pair of vocabulary indices and the total window count."""
    spans, num_windows = _find_spans(texts, vocabulary, window_size)
    counts = np.zeros(len(pairs), dtype=np.int64)
    num_words = max(1, min(WORDS_AT_ONCE // len(pairs), num_windows // 64 + 1))
    for start in range(0, num_windows, 64 * num_words):
        bitmaps = spans.between(start, start + 64 * num_words - 1).bitmaps(
            len(vocabulary), num_words
        )
        intersection = bitmaps[pairs[:, 0]] & bitmaps[pairs[:, 1]]
        counts += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return counts, num_windows

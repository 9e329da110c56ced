"""Tokenise a batch of essays into words with offsets and shape features for name recognition."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LOWER, CAPITALISED, CAPITALS, NUMBER = range(4)
# Separator types between words, in increasing order of precedence.
BLANK, SPACES, PUNCTUATION, SENTENCE_END = range(4)

_WORD, _UPPER, _DIGIT = 1, 2, 4
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Small enough that a chunk's per-character arrays fit in the CPU cache.
_CHUNK_BYTES = 100_000


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    hashes += np.uint64(1)
    hashes *= _HASH_BASE
    hashes ^= hashes >> np.uint64(29)
    return hashes


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integers into an order-dependent 64-bit hash."""
    hashes = np.zeros(1, np.uint64)
    for part in parts:
        hashes = _mix_bits(hashes + np.asarray(part, np.int64).view(np.uint64))
    return hashes.view(np.int64)


def _character_properties(char: str) -> tuple[int, int, int]:
    """Return a character's class flags, separator type and lowercase code point."""
    if char.isalnum() or char == "_":
        flags = _WORD | _UPPER * char.isupper() | _DIGIT * char.isdigit()
        return flags, BLANK, ord(char.lower()[0])
    if char.isspace():
        return 0, {" ": BLANK, "\n": SENTENCE_END}.get(char, SPACES), 0
    return 0, SENTENCE_END if char in ".!?…" else PUNCTUATION, 0


class _Characters(NamedTuple):
    """Code points of LF-delimited texts, a property lookup table, and word and text boundaries."""

    codes: np.ndarray
    table: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Characters":
        text_list = texts.to_pylist()
        encoded = "\n".join(["", *text_list, ""]).encode("utf-32-le")
        codes = np.frombuffer(encoded, np.uint32).astype(np.intp)
        alphabet = np.append(np.arange(128), np.unique(codes[codes >= 128]))
        table = np.zeros((3, alphabet[-1] + 1), np.uint32)
        table[:, alphabet] = np.transpose(
            [_character_properties(chr(code)) for code in alphabet.tolist()]
        )
        in_word = (table[0] > 0).take(codes)
        boundaries = np.flatnonzero(np.diff(in_word)) + 1
        text_starts = np.cumsum([1, *(len(text) + 1 for text in text_list)])
        return cls(
            codes, table, boundaries[::2].copy(), boundaries[1::2].copy(), text_starts
        )

    def offsets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index and its start and end offsets within that text."""
        word_counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        text_indices = np.repeat(np.arange(len(word_counts)), word_counts)
        offsets = self.text_starts[text_indices]
        return text_indices, self.starts - offsets, self.ends - offsets

    def described(self) -> tuple[np.ndarray, ...]:
        """Return each word's ``offsets``, shape, preceding separator type and lowercase hash."""
        codes, (flags, separator_types, lower_codes), starts, ends, _ = self
        gaps = SPACES * (starts - np.append(0, ends)[:-1] > 1)
        # Most characters are spaces or lowercase letters, which affect neither separators nor shapes.
        positions = np.flatnonzero((separator_types | flags & _UPPER > 0).take(codes))
        relevant_codes = codes[positions]
        next_word = np.searchsorted(starts, positions, side="right")
        max_separators = np.zeros(len(starts) + 1, separator_types.dtype)
        np.maximum.at(max_separators, next_word, separator_types[relevant_codes])
        upper_counts = np.bincount(
            next_word[flags[relevant_codes] & _UPPER > 0] - 1, minlength=len(starts)
        )
        initial_flags = flags[codes[starts]]
        shapes = np.select(
            [
                initial_flags & _DIGIT > 0,
                upper_counts == ends - starts,
                initial_flags & _UPPER > 0,
            ],
            [NUMBER, CAPITALS, CAPITALISED],
        )
        segment_starts = np.append(0, starts)
        char_keys = np.arange(len(codes))
        char_keys -= np.repeat(
            segment_starts, np.diff(segment_starts, append=len(codes))
        )
        char_keys += combine_hashes(lower_codes).take(codes)
        prefix_sums = _mix_bits(char_keys.view(np.uint64)).cumsum().view(np.int64)
        word_hashes = prefix_sums[ends - 1] - prefix_sums[starts - 1]
        return (
            *self.offsets(),
            shapes,
            np.maximum(gaps, max_separators[:-1]),
            word_hashes,
        )


def _split_into_chunks(texts: pa.Array, offset: int = 0) -> list[tuple[int, pa.Array]]:
    if len(texts) < 2 or texts.nbytes <= _CHUNK_BYTES:
        return [(offset, texts)]
    mid = len(texts) // 2
    return _split_into_chunks(texts[:mid], offset) + _split_into_chunks(
        texts[mid:], offset + mid
    )


def _compute_word_columns(
    texts: pa.Array, extract_columns: Callable[[_Characters], tuple]
) -> list[np.ndarray]:
    """Compute per-word columns in chunks. The first column must be each word's text index."""
    chunk_results = []
    for offset, chunk in _split_into_chunks(texts):
        text_indices, *other_columns = extract_columns(_Characters.of(chunk))
        chunk_results.append((text_indices + offset, *other_columns))
    return [*map(np.concatenate, zip(*chunk_results))]


def span_offsets(
    texts: pa.Array, first_indices: np.ndarray, last_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert spans of ``Words`` indices to text indices and start and end character offsets."""
    text_indices, starts, ends = _compute_word_columns(texts, _Characters.offsets)
    return text_indices[first_indices], starts[first_indices], ends[last_indices]


class Words(NamedTuple):
    """The words (runs of letters, numbers and underscores) of a batch of texts, as flat arrays.

    Each word has its text index, its start and end offsets within that text, its shape, the type
    of the preceding separator, and a hash of its lowercase form.
    """

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    gaps: np.ndarray
    spellings: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise texts, which must not be null."""
        return cls(*_compute_word_columns(texts, _Characters.described))

    @property
    def is_capitalised(self) -> np.ndarray:
        """Whether each word starts with an uppercase letter."""
        return (self.shapes == CAPITALISED) | (self.shapes == CAPITALS)

    @property
    def pairs(self) -> np.ndarray:
        """The hash of the bigram ending at each word."""
        return combine_hashes(np.roll(self.spellings, 1), self.spellings)

    @property
    def in_name_pair(self) -> np.ndarray:
        """Whether one space separates each word from the previous word and either is capitalised."""
        return (self.gaps == BLANK) & (
            self.is_capitalised | np.roll(self.is_capitalised, 1)
        )

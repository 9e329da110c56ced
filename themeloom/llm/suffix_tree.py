"""Word-level suffixes truncated to a fixed depth, and the task-local suffix tree built from them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from themeloom.functions.arrays import contiguous, index_in, to_numpy
from themeloom.llm.texts import encode, to_bytes_and_offsets, hash_strings, mix_bits

PACKET_SCHEMA = "group bigint, lang string, codes binary, spelled string, counts binary"
# Packets encode common words in two bytes. This code marks an out-of-vocabulary word stored as text.
OOV_CODE = 2**16 - 1

# Segment delimiters end a text segment, which phrases never cross; word delimiters separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_WORD, _BLANK, _END = range(3)
_BYTE_CLASSES = bytes(
    _END if b in SEGMENT_DELIMITERS else _BLANK if b in WORD_DELIMITERS else _WORD
    for b in range(256)
)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words), " "
    )


def _pack_rows(rows: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack the rows between consecutive offsets into binary values that are opaque to Spark."""
    byte_offsets = (row_offsets * rows[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


class Suffixes(NamedTuple):
    """Weighted, equal-length paths, each a language followed by the leading words of a suffix.

    ``symbols`` has one row per level and one column per path. Level 0 indexes into ``langs`` and
    the other levels into ``words``. Paths are padded with empty strings past their segment's end.
    """

    langs: pa.Array
    words: pa.Array
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, langs: pa.Array, texts: pa.Array, depth: int) -> "Suffixes":
        """Build one path starting at each word of the ASCII-lowercased texts."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        data, text_starts = to_bytes_and_offsets(terminated_texts)
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(byte_classes == _WORD, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        word_bytes = data.lower().translate(None, SEGMENT_DELIMITERS + WORD_DELIMITERS)
        tokens = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, word_bytes))
        )
        (lang_names, text_lang_ids), (words, word_ids) = encode(langs), encode(tokens)

        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _END))
        ] = True
        symbols = np.empty((depth + 1, len(starts)), np.int32)
        symbols[0] = np.repeat(
            text_lang_ids, np.diff(np.searchsorted(starts, text_starts))
        )
        symbols[1] = word_ids
        for level in range(2, depth + 1):
            symbols[level] = np.where(
                is_segment_start[1:], len(words), np.roll(symbols[level - 1], -1)
            )
        words = pa.concat_arrays([words, pa.array([""])])
        return cls(lang_names, words, symbols, np.ones(len(starts), np.int64))

    @classmethod
    def of_packets(
        cls, packets: pa.Table, depth: int, vocabulary: pa.Array
    ) -> "Suffixes":
        """Deserialise paths from rows that ``to_packets`` encoded with the same ``vocabulary``."""
        lang_names, packet_lang_ids = encode(contiguous(packets["lang"]))
        codes, _ = to_bytes_and_offsets(contiguous(packets["codes"]))
        counts, offsets = to_bytes_and_offsets(contiguous(packets["counts"]))
        oov_tokens = pc.split_pattern(contiguous(packets["spelled"]), " ").flatten()
        oov_words, oov_ids = encode(
            oov_tokens.filter(pc.not_equal(oov_tokens, "")).cast(pa.string())
        )
        word_ids = np.frombuffer(codes, "<u2").astype(np.int32)
        word_ids[word_ids == OOV_CODE] = len(vocabulary) + oov_ids
        counts = np.frombuffer(counts, "<u4")
        lang_ids = np.repeat(
            packet_lang_ids.astype(np.int32), np.diff(offsets) // counts.itemsize
        )
        symbols = np.vstack([lang_ids, word_ids.reshape(-1, depth).T])
        return cls(
            lang_names,
            pa.concat_arrays([vocabulary, oov_words]),
            symbols,
            counts.astype(np.int64),
        )

    def take(self, paths: np.ndarray) -> "Suffixes":
        """Select paths by index or boolean mask."""
        return self._replace(symbols=self.symbols[:, paths], counts=self.counts[paths])

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield hashes of each path's language and first n words, for n = 1, 2 and so on."""
        hashes = hash_strings(self.langs)[self.symbols[0]]
        word_hashes = hash_strings(self.words)
        for word_ids in self.symbols[1:]:
            hashes = mix_bits(mix_bits(hashes + np.uint64(1)) ^ word_hashes[word_ids])
            yield hashes.view(np.int64)

    def to_packets(self, groups: np.ndarray, vocabulary: pa.Array) -> pa.RecordBatch:
        """Serialise the paths into one ``PACKET_SCHEMA`` row per group and language.

        A word's code is its index in ``vocabulary``, which must contain the empty string.
        """
        packet_keys, packet_ids = encode(groups * len(self.langs) + self.symbols[0])
        paths = self.take(
            np.argsort(
                packet_ids.astype(np.min_scalar_type(len(packet_keys))), stable=True
            )
        )
        offsets = np.append(0, np.cumsum(np.bincount(packet_ids)))
        group_ids, lang_ids = np.divmod(to_numpy(packet_keys), len(self.langs))
        word_ids = paths.symbols[1:].T
        vocab_indices = index_in(self.words, vocabulary)
        codes = np.where(vocab_indices < 0, OOV_CODE, vocab_indices).astype("<u2")[
            word_ids
        ]
        oov_indices = np.nonzero(codes == OOV_CODE)
        columns = {
            "group": group_ids,
            "lang": self.langs.take(lang_ids),
            "codes": _pack_rows(codes, offsets),
            "spelled": _join_words(
                self.words.take(word_ids[oov_indices]),
                np.searchsorted(oov_indices[0], offsets),
            ),
            "counts": _pack_rows(paths.counts.astype("<u4"), offsets),
        }
        return pa.record_batch(columns)


class _Level(NamedTuple):
    """The parent index and incoming edge symbol of each node at one tree depth."""

    parents: np.ndarray
    symbols: np.ndarray


class SuffixTree:
    """A trie of suffix paths. Identical paths share a leaf, which holds their total count."""

    def __init__(self, suffixes: Suffixes):
        self._langs = suffixes.langs
        self._words = suffixes.words
        self._levels = []
        radix = max(len(self._langs), len(self._words))
        nodes = np.zeros(len(suffixes.counts), np.int64)
        for symbols in suffixes.symbols:
            edges, nodes = np.unique(nodes * radix + symbols, return_inverse=True)
            self._levels.append(
                _Level(*(part.astype(np.int32) for part in divmod(edges, radix)))
            )
        self._leaf_totals = np.zeros(len(self._levels[-1].symbols), np.int64)
        np.add.at(self._leaf_totals, nodes, suffixes.counts)

    def _paths(
        self, depth: int, nodes: np.ndarray | slice, totals: np.ndarray
    ) -> Suffixes:
        symbols = np.empty((depth + 1, len(totals)), np.int32)
        for level in range(depth, -1, -1):
            symbols[level] = self._levels[level].symbols[nodes]
            nodes = self._levels[level].parents[nodes]
        return Suffixes(self._langs, self._words, symbols, totals)

    def leaves(self) -> Suffixes:
        """Return the distinct paths, ordered so that paths with a common prefix are adjacent."""
        return self._paths(len(self._levels) - 1, slice(None), self._leaf_totals)

    def nodes(self, min_count: int, split_depths: np.ndarray) -> Iterator[Suffixes]:
        """Yield the paths and total counts of frequent nodes, level by level from the leaves up.

        ``split_depths`` gives, for each leaf, the depth from which its ancestors' subtrees are
        entirely in this tree. Shallower nodes also have leaves in other trees, so their partial
        counts are emitted regardless of ``min_count``.
        """
        totals = self._leaf_totals
        for depth in reversed(range(len(self._levels))):
            selected_nodes = np.flatnonzero(
                (totals >= min_count) | (depth < split_depths)
            )
            yield self._paths(depth, selected_nodes, totals[selected_nodes])
            first_children = np.flatnonzero(
                np.diff(self._levels[depth].parents, prepend=-1)
            )
            totals = np.add.reduceat(totals, first_children)
            split_depths = split_depths[first_children]


def phrase_rows(paths: Suffixes) -> pa.RecordBatch:
    """Return ``lang``, ``phrase`` and ``frequency`` for the paths that fit within their segment."""
    phrase_length = len(paths.symbols) - 1
    if phrase_length:
        paths = paths.take(to_numpy(pc.not_equal(paths.words, ""))[paths.symbols[-1]])
    words = paths.words.take(paths.symbols[1:].T.ravel())
    columns = {
        "lang": paths.langs.take(paths.symbols[0]),
        "phrase": _join_words(words, np.arange(len(paths.counts) + 1) * phrase_length),
        "frequency": paths.counts,
    }
    return pa.record_batch(columns)

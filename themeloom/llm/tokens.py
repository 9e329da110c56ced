"""Encode texts as token IDs using a ``tokenizers`` vocabulary file.

Each text's token IDs are serialized as little-endian unsigned 32-bit integers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from themeloom.functions.arrays import Tokens, to_lists
from themeloom.llm.texts import encode, split_words

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 400_000

_LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = ".,;:!?#$%&*"
_WORDS_PER_CALL = 200
# Combinations of letters, punctuation, digits and whitespace that per-word encoding must handle.
_PROBE_TEXTS = [
    " It's  A\ttest, isn't it?!\r\n\nÉTÉ déjà: Straße.",
    "12,5% x=1 (Done) done. 漢字 ",
    "",
]


def _concat_ids_by_text(words: Tokens, ids: pa.Array) -> pa.Array:
    return pc.binary_join(to_lists(ids, words.owner, words.texts), b"")


class TextEncoder:
    """Encoder that produces the same IDs as ``Tokenizer.encode`` without added special tokens.

    A tokenizer that lowercases, drops whitespace and uses an end-of-word suffix encodes each word
    independently of its context. In that case each distinct word is encoded once and cached, which
    is several times faster. Other tokenizers receive the full texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self.word_wise = bool(suffix) and self._passes_probe()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.word_wise:
            return self._by_words(texts)
        return pa.array(self._one_by_one(texts.to_pylist()), pa.binary())

    def _passes_probe(self) -> bool:
        words = ["done", "déjà", "?!"]
        if self._side_by_side(words) != self._one_by_one(words):
            return False
        return self._by_words(pa.array(_PROBE_TEXTS)).to_pylist() == self._one_by_one(
            _PROBE_TEXTS
        )

    def _one_by_one(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _side_by_side(self, words: list[str]) -> list[bytes]:
        """Batch-encode letter-only or punctuation-only words, splitting at end-of-word tokens."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        lines = [" ".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = b"".join(self._one_by_one(lines))
        ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        offsets = [0, *(ends * ID_TYPE.itemsize).tolist()]
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def _remembered(self, parts: pa.Array) -> pa.Array:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        cache = self._known
        keys = parts.to_numpy(zero_copy_only=False)
        uncached = np.array([key not in cache for key in keys], bool)
        batchable = pc.match_substring_regex(
            parts.filter(uncached), f"^(?:{_LETTERS_PATTERN}|[{_PUNCTUATION}]+)$"
        )
        batchable = batchable.to_numpy(zero_copy_only=False)
        for mask, encoder in (
            (batchable, self._side_by_side),
            (~batchable, self._one_by_one),
        ):
            words = keys[uncached][mask].tolist()
            cache.update(zip(words, encoder(words), strict=True))
        return pa.array([cache[key] for key in keys], pa.binary())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        forms, form_indices = encode(words.values)
        # Encode trailing punctuation separately so that "Word," and "word." share a cache entry.
        splittable = pc.match_substring_regex(
            forms, f"^{_LETTERS_PATTERN}[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            splittable, pc.ascii_lower(pc.ascii_rtrim(forms, _PUNCTUATION)), forms
        )
        letters = "".join(filter(str.isalpha, map(chr, range(256))))
        punctuation = pc.if_else(splittable, pc.utf8_ltrim(forms, letters), "")
        parts, part_indices = encode(pa.concat_arrays([stems, punctuation]))
        ids = self._remembered(parts).take(part_indices)
        form_ids = pc.binary_join_element_wise(
            ids[: len(forms)], ids[len(forms) :], b""
        )
        return _concat_ids_by_text(words, form_ids.take(form_indices))

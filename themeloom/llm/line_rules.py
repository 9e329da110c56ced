"""Line-level quality filters: remove failing lines, then reject documents that lost too much text.

Lines are split on line feeds, and words are split on ASCII whitespace. The rules follow
Raffel et al. (2020) and Penedo et al. (2023).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.functions.arrays import to_lists, to_numpy
from themeloom.llm.frames import column, unique_column_name
from themeloom.llm.texts import encode, to_bytes_and_offsets, map_texts, split_words

SYMBOLS = b"#*$%&|<>"
# Tokens that separate menu or breadcrumb items.
SEPARATORS = ("|", "||", ">", ">>", "»", "›", "•", "·", "/", "::")
# Site navigation labels, matched against the whole line.
MENU_ITEMS = (
    "about us",
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "main menu",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
    "subscribe",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "our newsletter",
    "powered by wordpress",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the quality rules. A removed line is counted under the first rule it fails.

    Navigation: the line is a menu item, or has two or more separators that make up more than
    ``separator_share`` of its words. Boilerplate: it duplicates an earlier line, or contains a
    boilerplate phrase and has at most ``notice_words`` words, or has more than ``notice_share`` of
    its characters in sentences with such a phrase. Punctuation: it has no sentence terminator, or
    more than ``sentence_words`` words per terminator, or its symbols and exclamation marks exceed
    both two in total and ``marks_per_word`` per word.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``repeat_percent`` percent of them are in a repeated n-gram of ``window_words`` words. Otherwise
    it is kept unless the removed lines account for more than ``max_loss`` of its word characters.
    """

    separator_share: float = 0.2
    notice_words: int = 30
    marks_per_word: float = 0.5
    menu_items: tuple[str, ...] = MENU_ITEMS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    repeat_percent: int = 50
    window_words: int = 3
    max_loss: float = 0.5
    notice_share: float = 0.4
    sentence_words: int = 150


def _count_bytes(data: bytes, offsets: np.ndarray, target_bytes: bytes) -> np.ndarray:
    mask = data.translate(bytes(byte in target_bytes for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets))


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    _, codes = encode(keys)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _flag_repeated_ngrams(
    word_ids: np.ndarray, doc_idx: np.ndarray, n: int
) -> np.ndarray:
    """Flag words in an n-gram that repeats within their document. Matching is exact, not hashed."""
    covered = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(doc_idx[: max(len(doc_idx) - n + 1, 0)] == doc_idx[n - 1 :])
    ngram_ids = doc_idx[starts]
    # Encode the n-grams one word at a time, pruning each as soon as its prefix is unique.
    for shift in range(n):
        _, ngram_ids = encode(ngram_ids * len(word_ids) + word_ids[starts + shift])
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    for shift in range(n):
        covered[starts + shift] = True
    return covered


def _match_phrases(
    lines: pa.Array, pattern: str, phrases: tuple[str, ...]
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(lines), bool)
    alternation = "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return to_numpy(
        pc.match_substring_regex(lines, pattern.format(alternation), ignore_case=True)
    )


def _flag_boilerplate_lines(
    lines: pa.Array, n_words: np.ndarray, rules: LineRules
) -> np.ndarray:
    """Flag boilerplate notices, but not paragraphs that merely mention a boilerplate phrase."""
    matched = _match_phrases(lines, "{}", rules.boilerplate_phrases)
    candidates = lines.filter(matched)
    split = pc.split_pattern(
        pc.replace_substring_regex(candidates, _SENTENCE_END_PATTERN, "\\0\n"), "\n"
    )
    sentences = split.flatten()
    line_idx = to_numpy(pc.list_parent_indices(split))
    has_phrase = _match_phrases(sentences, "{}", rules.boilerplate_phrases)
    n_chars = np.bincount(
        line_idx, to_numpy(pc.utf8_length(sentences)) * has_phrase, len(candidates)
    )
    is_notice = matched & (n_words <= rules.notice_words)
    is_notice[matched] |= n_chars > rules.notice_share * to_numpy(
        pc.utf8_length(candidates)
    )
    return is_notice


def _clean_texts(texts: pa.Array, rules: LineRules) -> pa.Array:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    doc_idx = to_numpy(pc.list_parent_indices(split))
    words = split_words(lines)
    vocab, word_ids = encode(words.values)

    def sum_per_line(vocab_values: pa.Array) -> np.ndarray:
        return np.bincount(words.owner, to_numpy(vocab_values)[word_ids], len(lines))

    n_words = np.bincount(words.owner, minlength=len(lines))
    n_chars = sum_per_line(pc.utf8_length(vocab))
    n_separators = sum_per_line(pc.is_in(vocab, pa.array(SEPARATORS)))
    data, offsets = to_bytes_and_offsets(lines)
    n_symbols = _count_bytes(data, offsets, SYMBOLS)
    n_marks = n_symbols + _count_bytes(data, offsets, b"!")
    n_sentences = to_numpy(
        pc.count_substring_regex(lines, _SENTENCE_END_PATTERN)
    ).astype(np.int64)
    has_words = n_words > 0
    is_duplicate = has_words & _flag_duplicates(doc_idx * len(lines) + encode(lines)[1])
    in_repeated_ngram = _flag_repeated_ngrams(
        word_ids, doc_idx[words.owner], rules.window_words
    )

    is_navigation = (n_separators >= 2) & (
        n_separators > rules.separator_share * n_words
    )
    is_navigation |= _match_phrases(
        lines, r"^[^\pL\pN]*(?:{})[^\pL\pN]*$", rules.menu_items
    )
    is_boilerplate = is_duplicate | _flag_boilerplate_lines(lines, n_words, rules)
    fails_punctuation = n_words > rules.sentence_words * n_sentences
    fails_punctuation |= (n_marks > 2) & (n_marks > rules.marks_per_word * n_words)
    is_removed = is_navigation | is_boilerplate | fails_punctuation

    line_metrics = (
        n_words,
        n_chars,
        n_symbols,
        is_duplicate,
        words.count_per_text(in_repeated_ngram),
        has_words,
        is_navigation,
        is_boilerplate & ~is_navigation,
        fails_punctuation & ~is_navigation & ~is_boilerplate,
        n_chars * is_removed,
    )
    counts = [
        np.bincount(doc_idx, metric, len(texts)).astype(np.int64)
        for metric in line_metrics
    ]
    clean_lines = to_lists(lines.filter(~is_removed), doc_idx[~is_removed], len(texts))
    return pa.StructArray.from_arrays(
        [*counts, pc.binary_join(clean_lines, "\n")], [*_COUNT_COLUMNS, "text"]
    )


def apply_line_rules(
    documents: DataFrame, rules: LineRules = LineRules(), text_column: str = "text"
) -> DataFrame:
    """Add ``clean_text``, quality metrics, and the ``base_failed`` and ``kept`` flags.

    Metrics on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_repeat_words``, and ``n_lines`` and ``n_dup_lines`` (non-blank lines only). Metrics on the
    cleaning: the number of lines removed by each rule, and ``removed_chars``. Blank lines are
    preserved. Each row is evaluated independently and without truncation, so duplicate rows get
    identical results. Null text is treated as empty: its metrics are zero and it is not kept.
    Empty input returns no rows, and existing columns with the output names are overwritten.
    """
    result_column = unique_column_name(documents, "findings")
    fields = ", ".join(f"{name}: bigint" for name in _COUNT_COLUMNS)
    cleaned = map_texts(
        column(text_column),
        partial(_clean_texts, rules=rules),
        f"struct<{fields}, text: string>",
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.repeat_percent * col("n_words")
    within_max_loss = col("removed_chars") <= rules.max_loss * col("word_chars")
    return (
        documents.withColumn(result_column, cleaned)
        .withColumns({name: col(result_column)[name] for name in _COUNT_COLUMNS})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & within_max_loss)
        .withColumn("clean_text", col(result_column)["text"])
        .drop(result_column)
    )

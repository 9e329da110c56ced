"""Whole-word matching of multiple literal phrases in a single text.

Spark's regular expressions do not return offsets and need one scan per phrase. An Aho-Corasick
automaton finds any number of phrases in a single scan.
"""

from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple

import ahocorasick


class Match(NamedTuple):
    """Code point offsets of a match (end exclusive) and the index of the matched phrase."""

    start: int
    end: int
    phrase: int


def fold_case(text: str) -> str:
    """Apply Unicode simple case folding, which preserves character offsets."""
    folded = text.casefold()
    if len(folded) == len(text):
        return folded
    candidates = ((char.casefold(), char.lower(), char) for char in set(text))
    return text.translate({ord(forms[-1]): min(forms, key=len) for forms in candidates})


def _is_word_character(char: str) -> bool:
    return char.isalnum() or char == "_"


class PhraseFinder:
    """Finds phrases that, by default, are not adjacent to a letter, number or underscore.

    Matching is case-sensitive except for phrases whose indices are in ``ignore_case_ids``.
    """

    def __init__(
        self,
        phrases: Sequence[str],
        ignore_case_ids: Container[int] = (),
        whole_words: bool = True,
    ):
        self._phrases = phrases
        self._any_case = ignore_case_ids
        self._whole_words = whole_words
        self.fold = fold_case if ignore_case_ids else str
        self.longest = max(map(len, phrases), default=0)
        self._automaton = ahocorasick.Automaton()
        for phrase_id, key in enumerate(map(self.fold, phrases)):
            self._automaton.add_word(key, (*self._automaton.get(key, ()), phrase_id))
        self._automaton.make_automaton()

    def _scan(self, folded: str) -> Iterable[tuple[int, tuple[int, ...]]]:
        return self._automaton.iter(folded) if self.longest else ()

    def _holds(self, text: str, start: int, end: int, phrase_id: int) -> bool:
        prev_char = text[start - 1 : start]
        next_char = text[end : end + 1]
        if self._whole_words and (
            _is_word_character(prev_char) or _is_word_character(next_char)
        ):
            return False
        return (
            phrase_id in self._any_case or text[start:end] == self._phrases[phrase_id]
        )

    def occurring(self, folded: str) -> set[int]:
        """Return the indices of phrases that are substrings of a text normalised with ``fold``."""
        return {
            phrase_id
            for _, phrase_ids in self._scan(folded)
            for phrase_id in phrase_ids
        }

    def find_all(self, text: str) -> list[Match]:
        """Return all matches of all phrases, including overlapping ones."""
        matches = []
        for last, phrase_ids in self._scan(self.fold(text)):
            # Fast path: most hits of a short phrase end inside a word, so skip them early.
            if self._whole_words and text[last + 1 : last + 2].isalnum():
                continue
            for phrase_id in phrase_ids:
                start = last + 1 - len(self._phrases[phrase_id])
                if self._holds(text, start, last + 1, phrase_id):
                    matches.append(Match(start, last + 1, phrase_id))
        return matches

    def find_one(self, text: str, folded: str, phrase_id: int) -> list[Match]:
        """Return the non-overlapping matches of one phrase, from left to right."""
        key = self.fold(self._phrases[phrase_id])
        matches = []
        start = 0
        while (start := folded.find(key, start)) >= 0:
            if self._holds(text, start, start + len(key), phrase_id):
                matches.append(Match(start, start + len(key), phrase_id))
                start += len(key)
            else:
                start += 1
        return matches


def leftmost_longest(matches: Iterable[Match]) -> list[Match]:
    """Select non-overlapping matches, preferring leftmost, then longest, then first listed."""
    selected, prev_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.phrase)
    ):
        if match.start >= prev_end:
            selected.append(match)
            prev_end = match.end
    return selected


def replace_matches(
    text: str, matches: Iterable[Match], replacements: Sequence[str]
) -> str:
    """Replace each match with the replacement for its phrase. Matches must not overlap."""
    parts, prev_end = [], 0
    for start, end, phrase_id in matches:
        parts += (text[prev_end:start], replacements[phrase_id])
        prev_end = end
    return "".join(parts) + text[prev_end:]

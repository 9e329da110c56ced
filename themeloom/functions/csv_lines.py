"""Detect record boundaries in a block of CSV lines, following the rules in ``csv_syntax``.

Each line is represented only by its size and by flags that define its parser state transitions.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Between records, a line is a WHOLE record or OPENS a quoted field. Inside a field, it CLOSES the
# record or KEEPS a field open. A line with neither flag for the current state is a parse error.
WHOLE, OPENS, CLOSES, KEEPS, LOOKS_LIKE_START = (1 << bit for bit in range(5))
# QUOTED: the line contains a quote. STRAY: its first quote is in the middle of a field.
# REOPENS: it looks like a record start and its only quote opens a field.
QUOTED, STRAY, REOPENS = (1 << bit for bit in range(5, 8))
BETWEEN, IN_FIELD, IN_BROKEN = STATES = range(3)

# Length assigned to a record with a false closing quote, so that it exceeds any size limit.
_FALSE_CLOSE_SENTINEL = 2.0**60


class Lookahead(NamedTuple):
    """Byte distances to the end of the open record and to the next likely record start.

    ``closes`` is infinite if a parse error or the end of the file comes first. ``stray`` is 1 if
    the next quote is a stray quote and 0 otherwise. NaN means unknown.
    """

    closes: float
    restarts: float
    stray: float


END_OF_FILE = Lookahead(np.inf, 0.0, 0.0)
UNKNOWN = Lookahead(np.nan, np.nan, np.nan)


class LineSegment(NamedTuple):
    """A line range of complete records, or a partial record if ``continues`` or ``unfinished``."""

    first: int
    lines: int
    continues: bool
    unfinished: bool


def _next_marked_value(
    mask: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    indices = np.append(np.where(mask, np.arange(len(mask)), len(mask)), len(mask))
    return np.append(values, default)[np.minimum.accumulate(indices[::-1])[::-1]]


class LineBlock(NamedTuple):
    """The ``flags`` and byte ``sizes`` of consecutive lines."""

    flags: np.ndarray
    sizes: np.ndarray

    def _has(self, flag: int) -> np.ndarray:
        return self.flags & flag > 0

    def outlooks(
        self, end_lookahead: Lookahead
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lookahead values at the start of each line and at the end of the block."""
        starts = np.append(0, np.cumsum(self.sizes))
        stray = _next_marked_value(
            self._has(QUOTED), self._has(STRAY), end_lookahead.stray
        )
        is_false_close = self._has(REOPENS) & (stray[1:] == 1)
        ends = np.where(
            self._has(CLOSES),
            starts[1:] + _FALSE_CLOSE_SENTINEL * is_false_close,
            np.inf,
        )
        closes = _next_marked_value(
            ~self._has(KEEPS), ends, starts[-1] + end_lookahead.closes
        )
        is_likely_start = self._has(LOOKS_LIKE_START)
        restarts = _next_marked_value(
            is_likely_start, starts[:-1], starts[-1] + end_lookahead.restarts
        )
        return closes - starts, restarts - starts, stray

    def readings(
        self, end_lookahead: Lookahead, max_bytes: int
    ) -> list[tuple[int, list[LineSegment]]]:
        """Return the final parser state and the line segments for each possible initial state.

        A record that would exceed ``max_bytes`` is treated as malformed, and a malformed record
        that would exceed it is limited to one line. A segment ends after such a record, so that
        parsing the segment on its own yields the same records.
        """
        closes, restarts = (
            self.sizes + distances[1:] for distances in self.outlooks(end_lookahead)[:2]
        )
        is_multiline = self._has(OPENS) & (closes <= max_bytes)
        can_skip = restarts <= max_bytes
        is_malformed = ~self._has(WHOLE) & ~is_multiline
        is_truncated = is_malformed & (~can_skip | self._has(OPENS) & (closes < np.inf))
        from_between = np.select(
            [is_multiline, is_malformed & can_skip], [IN_FIELD, IN_BROKEN], BETWEEN
        )
        from_field = np.where(self._has(KEEPS), IN_FIELD, BETWEEN)
        from_broken = np.where(self._has(LOOKS_LIKE_START), from_between, IN_BROKEN)

        # A prefix scan composes the transitions to give the state before each line.
        states = np.vstack(
            [STATES, np.column_stack([from_between, from_field, from_broken])]
        )
        stride = 1
        while stride < len(states):
            states[stride:] = np.take_along_axis(
                states[stride:], states[:-stride], axis=1
            )
            stride *= 2
        return [(int(path[-1]), self._runs(path, is_truncated)) for path in states.T]

    def _runs(self, states: np.ndarray, is_truncated: np.ndarray) -> list[LineSegment]:
        is_recovery_point = (states == IN_BROKEN) & np.append(
            self._has(LOOKS_LIKE_START), False
        )
        is_start = (states == BETWEEN) | is_recovery_point
        starts = np.flatnonzero(is_start)
        boundaries = {
            0,
            len(self.flags),
            *starts[:1],
            *starts[-1:],
            *starts[1:][is_truncated[starts[:-1]]],
        }
        return [
            LineSegment(
                int(start), int(end - start), not is_start[start], not is_start[end]
            )
            for start, end in pairwise(sorted(boundaries))
        ]

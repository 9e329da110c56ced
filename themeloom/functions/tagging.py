"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001) for one batch.

Sequences are concatenated, and each token has a row of hashed feature indices. Each time step is
vectorised across all sequences in the batch, so it takes only a few array operations. A model is a
weight matrix with one column per tag: one row per feature, then one transition row per previous tag.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3

_FORBIDDEN_SCORE = -50.0
_ALL_TAGS = np.ones((NUM_TAGS, NUM_TAGS))
_BIDIRECTIONAL_MASK = np.kron(np.eye(2), _ALL_TAGS)
# Weights stay far from underflow even after this many consecutive forbidden transitions.
_RESCALE_INTERVAL = 4


class Shared(NamedTuple):
    """Extra features shared by many tokens: one row per token type, and each token's type index."""

    features: np.ndarray
    kinds: np.ndarray

    @classmethod
    def none(cls, num_tokens: int) -> "Shared":
        """Create an instance with no shared features."""
        return cls(np.zeros((1, 0), np.intp), np.zeros(num_tokens, np.intp))

    def within(self, token_slice: slice) -> "Shared":
        """Return the shared features for a slice of tokens, dropping unused token types."""
        used_types, type_indices = _distinct_rows(
            self.kinds[token_slice], len(self.features)
        )
        return Shared(self.features.take(used_types, axis=0), type_indices)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _distinct_rows(rows: np.ndarray, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``distinct``, but avoids hashing by using a lookup table for indices below ``num_rows``."""
    lookup = np.empty(num_rows, np.int32)
    positions = np.arange(len(rows), dtype=np.int32)
    lookup[rows] = positions
    unique_rows = rows.compress(lookup.take(rows) == positions)
    lookup[unique_rows] = positions[: len(unique_rows)]
    return unique_rows, lookup.take(rows).astype(np.intp)


def _compute_tag_scores(
    model: np.ndarray, features: np.ndarray, is_start: np.ndarray, shared: Shared
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition scores, penalising INSIDE tags with no opening BEGIN."""
    emissions = model.take(features.T, axis=0).sum(axis=0)
    transitions = model[-NUM_TAGS:].copy()
    emissions += (
        model.take(shared.features.T, axis=0).sum(axis=0).take(shared.kinds, axis=0)
    )
    emissions[is_start, INSIDE] += _FORBIDDEN_SCORE
    transitions[OUTSIDE, INSIDE] += _FORBIDDEN_SCORE
    return emissions, transitions


def _side_by_side(
    is_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
    """Pack tokens in time-major order, longest sequence first.

    Returns the forward token order, the backward token order, and the (previous, current) slices
    for each time step.
    """
    starts = np.flatnonzero(is_start)
    lengths = np.append(starts[1:], len(is_start)) - starts
    batch_sizes = len(starts) - np.bincount(lengths).cumsum()[:-1]
    offsets = batch_sizes.cumsum() - batch_sizes
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    sequence = np.argsort(-lengths, kind="stable")[
        np.arange(len(is_start)) - offsets[step]
    ]
    bounds = zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist())
    step_slices = [
        (slice(prev, prev + size), slice(curr, curr + size))
        for prev, curr, size in bounds
    ]
    return starts[sequence] + step, (starts + lengths - 1)[sequence] - step, step_slices


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def viterbi_decode(
    model: np.ndarray,
    features: np.ndarray,
    is_start: np.ndarray,
    shared: Shared | None = None,
) -> np.ndarray:
    """Find the most likely tags with the Viterbi algorithm; ``is_start`` marks sequence starts."""
    emissions, transitions = _compute_tag_scores(
        model, features, is_start, shared or Shared.none(len(is_start))
    )
    order, _, step_slices = _side_by_side(is_start)
    scores = emissions.take(order, axis=0).T.copy()
    for prev, curr in step_slices:
        scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    tags = scores.argmax(axis=0)
    for prev, curr in reversed(step_slices):
        tags[prev] = (scores[:, prev] + transitions.take(tags[curr], axis=1)).argmax(
            axis=0
        )
    return tags[_invert_permutation(order)]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's forward and backward tag weights, both including its own emission.

    Both passes run in the same loop. Weights are only defined up to a per-token scale factor.
    """
    fwd_order, bwd_order, step_slices = _side_by_side(is_start)
    weights = emissions.take(np.column_stack([fwd_order, bwd_order]), axis=0).reshape(
        -1, 2 * NUM_TAGS
    )
    block_transitions = np.zeros_like(_BIDIRECTIONAL_MASK)
    block_transitions[:NUM_TAGS, :NUM_TAGS], block_transitions[NUM_TAGS:, NUM_TAGS:] = (
        transitions,
        transitions.T,
    )
    for step, (prev, curr) in enumerate(step_slices, 1):
        step_weights = weights[curr]
        step_weights *= weights[prev].dot(block_transitions)
        if step % _RESCALE_INTERVAL == 0:
            step_weights /= step_weights.dot(_BIDIRECTIONAL_MASK)
    interleaved = weights.reshape(-1, NUM_TAGS)
    return interleaved.take(
        2 * _invert_permutation(fwd_order), axis=0
    ), interleaved.take(2 * _invert_permutation(bwd_order) + 1, axis=0)


def likelihood_gradient(
    model: np.ndarray,
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    shared: Shared | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient of the tags' log likelihood as model row indices and values."""
    shared = shared or Shared.none(len(is_start))
    emissions, transitions = _compute_tag_scores(model, features, is_start, shared)
    emissions = np.exp(emissions - emissions.T.copy().max(axis=0)[:, None])
    transitions = np.exp(transitions)
    forward, backward = _forward_backward(emissions, transitions, is_start)

    one_hot = np.eye(NUM_TAGS).take(tags, axis=0)
    starts = np.flatnonzero(is_start)
    prev_indices = np.arange(-1, len(is_start) - 1)
    prev_forward = forward.take(prev_indices, axis=0)
    prev_one_hot = one_hot.take(prev_indices, axis=0)
    prev_forward[starts] = prev_one_hot[starts] = 0
    incoming = prev_forward.dot(transitions)
    incoming[starts] = 1
    backward /= (incoming * backward).dot(_ALL_TAGS)
    transition_gradient = (
        prev_one_hot.T @ one_hot - prev_forward.T @ backward * transitions
    )

    rows, inverse = _distinct_rows(
        np.concatenate([*features.T, *shared.features.T]), len(model)
    )
    gradient = np.empty((len(rows) + NUM_TAGS, NUM_TAGS))
    gradient[-NUM_TAGS:] = transition_gradient
    for tag, errors in enumerate((one_hot - incoming * backward).T.copy()):
        shared_errors = np.bincount(shared.kinds, errors, len(shared.features))
        feature_errors = [errors] * features.shape[1] + [
            shared_errors
        ] * shared.features.shape[1]
        gradient[:-NUM_TAGS, tag] = np.bincount(inverse, np.concatenate(feature_errors))
    return np.append(rows, np.arange(-NUM_TAGS, 0)), gradient


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert BIO tags to the first and last token index of each span."""
    next_is_inside = np.append(tags[1:] == INSIDE, False)[: len(tags)]
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(
        (tags != OUTSIDE) & ~next_is_inside
    )

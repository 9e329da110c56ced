"""Name tagging from context and word shape, weakly supervised by an incomplete name list.

Matches against the list provide the training labels for a sequence tagger. The features exclude
the spelling of capitalised words and use corpus statistics instead: how often a word is
capitalised mid-sentence, and how often it co-occurs with its neighbours. The model therefore
cannot memorise the list, and also tags unlisted names even though they are unlabelled in training.

Each task trains on its own partition, and the weights are averaged after each epoch (McDonald,
Hall and Mann 2010). The model has a fixed size, so an epoch does not shuffle any essays.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lower

from themeloom.functions.arrays import (
    Batches,
    derive_schema,
    from_matrix,
    to_lists,
    to_matrix,
    to_numpy,
    with_columns,
)
from themeloom.functions.tagging import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    NUM_TAGS,
    Shared,
    viterbi_decode,
    distinct,
    likelihood_gradient,
    tags_to_spans,
)
from themeloom.functions.word_shapes import (
    CAPITALISED,
    CAPITALS,
    LOWER,
    SENTENCE_END,
    Words,
    combine_hashes,
    span_offsets,
)
from themeloom.operators.names import (
    SPAN_COLUMNS,
    span_text,
    get_valid_spans,
    with_name_spans,
)
from themeloom.operators.recognizer import compare_spans, get_reviewed_texts
from themeloom.operators.sharing import sum_over_tasks
from themeloom.operators.side_table import SideTable
from themeloom.runtime import materialize_as_parquet

NUM_EPOCHS = 3
NUM_FEATURE_BUCKETS = 2**18
LEARNING_RATE = 0.3
WORDS_PER_UPDATE = 2_000
NAME_ODDS = 2.0

_MAX_WORDS_PER_BATCH = 150_000
_BYTES_PER_WORD = 6
# Bin edges for usage ratios. Bin 0 is reserved for counts too low to give a reliable ratio.
_RATIO_BIN_EDGES = np.array([0.02, 0.1, 0.3, 0.7, 0.9])
_MIN_OCCURRENCES = 2
_USAGE_COLUMNS = "seen", "shouted", "within", "capitalised_within"
_TRAITS = "shape", "gap", "casing", "shouting", "hold_back", "hold_on"
_TRAIT_BITS = 3
_WORD_BITS = _TRAIT_BITS * len(_TRAITS)
# Features are stored as binary so Spark transfers them in bulk, not per element, in every epoch.
_FEATURE_DTYPES = {"traits": "<i4", "cues": "<i4", "tags": "i1"}
_MODEL_ROW_DTYPE = np.dtype((np.void, 8 * NUM_TAGS))


def _split_batches(batches: Batches) -> Batches:
    """Split batches into bounded chunks of whole essays, sized by text, or by tags if absent."""
    for batch in batches:
        if "text" in batch.schema.names:
            sizes = to_numpy(pc.binary_length(batch["text"])) / _BYTES_PER_WORD
        else:
            sizes = to_numpy(pc.binary_length(batch["tags"]))
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _MAX_WORDS_PER_BATCH)) + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _pack_column(
    name: str, values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Pack the per-word values of a feature column into one binary value per essay."""
    data = values.astype(_FEATURE_DTYPES[name])
    offsets = (
        np.searchsorted(row_indices, np.arange(num_rows + 1)) * data.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), num_rows, buffers)


def _unpack_column(name: str, batch: pa.RecordBatch) -> np.ndarray:
    """Unpack a binary feature column into a flat array with one value per word."""
    return np.frombuffer(b"".join(batch[name].to_pylist()), _FEATURE_DTYPES[name])


def _count_batch_usage(words: Words) -> pa.RecordBatch:
    pairs = words.pairs[words.in_name_pair]
    is_mid_sentence = words.gaps != SENTENCE_END
    keys, key_indices = distinct(np.append(words.spellings, pairs))
    masks = (
        np.append(words.is_capitalised, np.ones(len(pairs), bool)),
        words.shapes == CAPITALS,
        is_mid_sentence,
        is_mid_sentence & words.is_capitalised,
    )
    counts = (
        np.bincount(key_indices[np.flatnonzero(mask)], minlength=len(keys))
        for mask in masks
    )
    return pa.record_batch([keys, *counts], ["key", *_USAGE_COLUMNS])


def count_usage(texts: DataFrame) -> DataFrame:
    """Count corpus usage of words, and of pairs containing a capitalised word, by hashed ``key``.

    ``seen`` counts occurrences of a pair or capitalised word, and ``shouted`` all-caps occurrences.
    ``within`` counts mid-sentence occurrences, and ``capitalised_within`` the capitalised subset.
    """

    def count_batches(batches: Batches) -> Batches:
        return (
            _count_batch_usage(Words.of(batch["text"]))
            for batch in _split_batches(batches)
        )

    schema = ", ".join(f"{name} bigint" for name in ("key", *_USAGE_COLUMNS))
    partial_counts = texts.select("text").mapInArrow(count_batches, schema)
    totals = partial_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in _USAGE_COLUMNS)
    )
    return totals.filter(f"seen > 0 AND greatest(seen, within) >= {_MIN_OCCURRENCES}")


class _Usage(NamedTuple):
    """Lookup table of ``count_usage`` rows, sorted once by key for binary search."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Usage":
        keys, *counts = map(
            to_numpy, table.select(["key", *_USAGE_COLUMNS]).sort_by("key").columns
        )
        return cls(keys, np.column_stack(counts))

    def counted(self, keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return a row of counts per ``_USAGE_COLUMNS`` entry; unknown or masked-out keys get 0."""
        result = np.zeros((len(_USAGE_COLUMNS), len(keys)), np.int64)
        indices = np.flatnonzero(mask)
        if len(self.keys):
            # Search in ascending key order for CPU cache locality, even on large tables.
            indices = indices[np.argsort(keys[indices])]
            positions = np.searchsorted(self.keys, keys[indices]) % len(self.keys)
            is_match = self.keys[positions] == keys[indices]
            result[:, indices[is_match]] = self.counts[positions[is_match]].T
        return result


def _usage_keys(texts: pa.Array) -> pa.Array:
    """Return each text's usage lookup keys: its capitalised words and the pairs containing one."""

    def extract_keys(batch: pa.RecordBatch) -> pa.Array:
        words = Words.of(batch["text"])
        keys = np.column_stack([words.spellings, words.pairs]).ravel()
        mask = np.column_stack([words.is_capitalised, words.in_name_pair]).ravel()
        return to_lists(keys[mask], np.repeat(words.owner, 2)[mask], len(batch))

    return pa.concat_arrays(
        [*map(extract_keys, _split_batches([pa.record_batch({"text": texts})]))]
    )


def _bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    bins = 1 + np.searchsorted(_RATIO_BIN_EDGES, numerator / np.maximum(denominator, 1))
    return bins * (denominator >= _MIN_OCCURRENCES)


def _pack_traits(words: Words, usage: _Usage) -> np.ndarray:
    """Bit-pack the ``_TRAITS`` of each word into one integer."""
    capitalised, all_caps, mid_sentence, capitalised_mid = usage.counted(
        words.spellings, words.is_capitalised
    )
    pair_counts, *_ = usage.counted(words.pairs, words.in_name_pair)
    usage_bins = (
        _bin_ratio(capitalised_mid, mid_sentence),
        _bin_ratio(all_caps, capitalised),
        _bin_ratio(pair_counts, capitalised),
        _bin_ratio(np.roll(pair_counts, -1), capitalised),
    )
    traits = (
        words.shapes,
        words.gaps,
        *(bins * words.is_capitalised for bins in usage_bins),
    )
    return sum(
        trait << _TRAIT_BITS * index for index, trait in enumerate(traits)
    ).astype(np.int32)


def _spans_to_tags(words: Words, spans: pa.Array) -> np.ndarray:
    """Convert the character spans of listed names to per-word BIO tags."""

    def to_word_indices(offsets: pa.Array) -> np.ndarray:
        positions = (to_numpy(pc.list_parent_indices(spans)) << 32) + to_numpy(offsets)
        return np.searchsorted((words.owner << 32) + words.starts, positions)

    starts, ends = (
        to_word_indices(spans.flatten().field(name)) for name in SPAN_COLUMNS
    )
    size = len(words.owner) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    tags = (INSIDE * coverage[:-1]).astype(np.int8)
    tags[starts[starts < ends]] = BEGIN
    return tags


def extract_word_features(texts: DataFrame, names: SideTable) -> DataFrame:
    """Return essays with per-word features (``traits``, ``cues``) and name-list labels (``tags``).

    A cue is the hashed spelling of a lowercase word, such as 'at' or 'of', and 0 for other words.
    """
    labelled_df = materialize_as_parquet(
        with_name_spans(texts.select("response_id", "text"), names)
    )
    return extract_features_from_spans(
        labelled_df, SideTable.of(count_usage(labelled_df))
    ).drop("spans")


def extract_features_from_spans(labelled_df: DataFrame, usage: SideTable) -> DataFrame:
    """Like ``extract_word_features``, given ``text``, name-list ``spans`` and usage counts."""

    def extract_features(batches: Batches, table: pa.Table) -> Batches:
        usage_lookup = _Usage.of(table)
        for batch in _split_batches(batches):
            words = Words.of(batch["text"])
            features = {
                "traits": _pack_traits(words, usage_lookup),
                "cues": words.spellings * (words.shapes == LOWER),
                "tags": _spans_to_tags(words, batch["spans"]),
            }
            packed = (
                _pack_column(*column, words.owner, len(batch))
                for column in features.items()
            )
            yield with_columns(batch, [], **dict(zip(features, packed)))

    schema = derive_schema(labelled_df, [], "traits binary, cues binary, tags binary")
    lookup_keys = arrow_udf(_usage_keys, "array<bigint>")("text")
    return materialize_as_parquet(
        usage.map(labelled_df, extract_features, schema, "key", lookup_keys)
    )


def _unpack_trait(traits: np.ndarray, name: str) -> np.ndarray:
    return traits >> _TRAIT_BITS * _TRAITS.index(name) & 2**_TRAIT_BITS - 1


def _build_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Shared]:
    """Return per-word cue features, a sentence-start mask and the shared trait features.

    The traits of a word and its neighbours have few distinct combinations, so each is hashed once.
    """
    traits = _unpack_column("traits", batch)
    cue = _unpack_column("cues", batch)
    is_sentence_start = _unpack_trait(traits, "gap") == SENTENCE_END
    traits64 = traits.astype(np.int64)
    contexts = (
        traits64
        | np.roll(traits64, 1) << _WORD_BITS
        | np.roll(traits64, -1) << 2 * _WORD_BITS
    )
    unique_contexts, context_ids = distinct(contexts)
    prev_traits = unique_contexts >> _WORD_BITS
    next_traits = unique_contexts >> 2 * _WORD_BITS
    shape, gap, casing, all_caps, left_association, _ = (
        _unpack_trait(unique_contexts, name) for name in _TRAITS
    )
    is_sentence_end = _unpack_trait(next_traits, "gap") == SENTENCE_END

    def get_prev(name: str) -> np.ndarray:
        return np.where(gap == SENTENCE_END, -1, _unpack_trait(prev_traits, name))

    def get_next(name: str) -> np.ndarray:
        return np.where(is_sentence_end, -1, _unpack_trait(next_traits, name))

    signature = combine_hashes(shape, gap, casing)
    next_signature = np.where(
        is_sentence_end,
        -1,
        combine_hashes(get_next("shape"), get_next("gap"), get_next("casing")),
    )
    trait_templates = (
        (shape,),
        (signature,),
        (shape, casing),
        (shape, all_caps),
        (signature, get_prev("shape"), get_prev("casing")),
        (signature, next_signature),
        (shape, gap, get_prev("shape"), left_association, get_prev("hold_on")),
        (shape, casing, get_next("gap"), get_next("shape"), get_next("hold_back")),
    )
    word_shape, word_gap, prev_shape, next_shape, next_gap = (
        values[context_ids]
        for values in (
            shape,
            gap,
            get_prev("shape"),
            get_next("shape"),
            get_next("gap"),
        )
    )
    cue_templates = (
        (cue, next_gap, next_shape),
        (cue, word_gap, prev_shape, next_gap, next_shape),
        (np.where(is_sentence_start, -1, np.roll(cue, 1)), word_gap, word_shape),
        (
            np.where(is_sentence_end[context_ids], -1, np.roll(cue, -1)),
            next_gap,
            word_shape,
        ),
    )

    def hash_to_buckets(templates: tuple, first_index: int) -> np.ndarray:
        hashes = [
            combine_hashes(index, *template)
            for index, template in enumerate(templates, first_index)
        ]
        return (np.array(hashes) & NUM_FEATURE_BUCKETS - 1).T

    return (
        hash_to_buckets(cue_templates, len(trait_templates)),
        is_sentence_start,
        Shared(hash_to_buckets(trait_templates, 0).copy(), context_ids),
    )


def _add_to_rows(
    matrix: np.ndarray, rows: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Add to distinct rows in place and return them. Whole-row writes are faster than ``+=``."""
    sums = matrix.take(rows, axis=0) + deltas
    matrix.view(_MODEL_ROW_DTYPE).put(rows, sums.view(_MODEL_ROW_DTYPE))
    return sums


def _train_partition(start: Broadcast, rate: float, batches: Batches) -> np.ndarray:
    """Run one AdaGrad epoch; return per-feature deltas times update count, then that count."""
    model = start.value.copy()
    grad_sq_sums = np.ones(start.value.shape)
    update_counts = np.zeros(len(model), np.int32)
    for batch in _split_batches(batches):
        (features, is_sentence_start, shared), tags = _build_features(
            batch
        ), _unpack_column("tags", batch)
        starts = np.flatnonzero(is_sentence_start)
        boundaries = starts[np.diff(starts // WORDS_PER_UPDATE, prepend=-1) > 0]
        for minibatch in (
            slice(*bounds) for bounds in pairwise([*boundaries, len(tags)])
        ):
            examples = (
                features[minibatch],
                is_sentence_start[minibatch],
                tags[minibatch],
                shared.within(minibatch),
            )
            rows, gradient = likelihood_gradient(model, *examples)
            row_sq_sums = _add_to_rows(grad_sq_sums, rows, np.square(gradient))
            _add_to_rows(model, rows, rate * gradient / np.sqrt(row_sq_sums))
            update_counts[rows] += 1
    return np.column_stack(
        [update_counts[:, None] * (model - start.value), update_counts]
    )


def train_tagger(features_df: DataFrame, num_epochs: int = NUM_EPOCHS) -> np.ndarray:
    """Train the tagger on the extracted word features and their tags.

    Weight deltas are averaged across tasks, weighted by how often each task updated the feature.
    """
    sc = features_df.sparkSession.sparkContext
    model = np.zeros((NUM_FEATURE_BUCKETS + NUM_TAGS, NUM_TAGS))
    examples = features_df.select("traits", "cues", "tags").filter("length(tags) > 0")
    for epoch in range(num_epochs):
        train = partial(
            _train_partition, sc.broadcast(model), LEARNING_RATE / (1 + epoch)
        )
        totals = sum_over_tasks(examples, train, (len(model), NUM_TAGS + 1))
        model = model + totals[:, :NUM_TAGS] / np.maximum(totals[:, NUM_TAGS:], 1)
    return model


def tagger_to_dataframe(spark: SparkSession, model: np.ndarray) -> DataFrame:
    """Return one row per ``feature`` that has non-zero ``weights``."""
    nonzero = np.flatnonzero(model.any(axis=1))
    return spark.createDataFrame(
        pa.table({"feature": nonzero, "weights": from_matrix(model[nonzero])})
    )


def tagger_from_dataframe(df: DataFrame) -> np.ndarray:
    """Rebuild a model from ``tagger_to_dataframe`` output (at most one row per feature bucket)."""
    table = df.toArrow()
    model = np.zeros((NUM_FEATURE_BUCKETS + NUM_TAGS, NUM_TAGS))
    model[to_numpy(table["feature"])] = to_matrix(table["weights"], NUM_TAGS)
    return model


def _broadcast_with_name_bias(
    spark: SparkSession, model: np.ndarray, name_odds: float
) -> Broadcast:
    biased_model = model.copy()
    biased_model[
        combine_hashes(0, CAPITALISED) % NUM_FEATURE_BUCKETS, OUTSIDE
    ] -= np.log(name_odds)
    return spark.sparkContext.broadcast(biased_model)


def _predict_new_spans(
    model: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each predicted span not fully covered by listed names."""
    labels = _unpack_column("tags", batch)
    if not len(labels):
        return tuple(np.zeros((3, 0), np.int64))
    first_words, last_words = tags_to_spans(
        viterbi_decode(model, *_build_features(batch))
    )
    unlabelled_cumsum = np.append(0, np.cumsum(labels == 0))
    is_new = unlabelled_cumsum[last_words + 1] > unlabelled_cumsum[first_words]
    return span_offsets(batch["text"], first_words[is_new], last_words[is_new])


def with_tagged_spans(
    features_df: DataFrame, model: np.ndarray, name_odds: float = NAME_ODDS
) -> DataFrame:
    """Replace the feature columns with ``tagged``, an array of the spans ``tag_names`` predicts."""
    broadcast_model = _broadcast_with_name_bias(
        features_df.sparkSession, model, name_odds
    )

    def tag_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            row_indices, *offsets = _predict_new_spans(broadcast_model.value, batch)
            spans = pa.StructArray.from_arrays(
                [values.astype(np.int32) for values in offsets], SPAN_COLUMNS
            )
            yield with_columns(
                batch,
                [*_FEATURE_DTYPES],
                tagged=to_lists(spans, row_indices, len(batch)),
            )

    tagged_ddl = "tagged array<struct<start_char: int, end_char: int>>"
    return features_df.mapInArrow(
        tag_batches, derive_schema(features_df, [*_FEATURE_DTYPES], tagged_ddl)
    )


def tag_names(
    features_df: DataFrame, model: np.ndarray, name_odds: float = NAME_ODDS
) -> DataFrame:
    """Return one row per predicted span with its ``name``, unless listed names fully cover it.

    Unlisted names are unlabelled in training, so the model underpredicts names (Elkan and Noto
    2008). ``name_odds`` corrects for this at every capitalised word; higher values raise recall.
    """
    broadcast_model = _broadcast_with_name_bias(
        features_df.sparkSession, model, name_odds
    )

    def tag_batches(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            (row_indices, starts, ends), texts = (
                _predict_new_spans(broadcast_model.value, batch),
                batch["text"].to_pylist(),
            )
            names = [
                texts[row][start:end]
                for row, start, end in zip(row_indices, starts, ends)
            ]
            columns = {
                "response_id": batch["response_id"].take(row_indices),
                "start_char": starts.astype(np.int32),
                "end_char": ends.astype(np.int32),
                "name": pa.array(names, pa.string()),
            }
            yield pa.record_batch(columns)

    schema = "response_id bigint, start_char int, end_char int, name string"
    return features_df.filter("length(tags) > 0").mapInArrow(tag_batches, schema)


def filter_unlisted_spans(spans: DataFrame, names: SideTable) -> DataFrame:
    """Return the spans whose ``name`` is not in the name list, ignoring case."""
    listed_names = SideTable.of(names.frame.select(lower("name").alias("listed")))
    return spans.join(
        listed_names.joinable, lower("name") == col("listed"), "left_anti"
    )


def score_unlisted(
    predictions: DataFrame, texts: DataFrame, entity_spans: DataFrame, names: SideTable
) -> DataFrame:
    """Compute precision, recall and F1 against the external recogniser's unlisted spans."""
    labels = get_valid_spans(texts, entity_spans).withColumn("name", span_text())
    return compare_spans(
        get_reviewed_texts(predictions, entity_spans),
        filter_unlisted_spans(labels, names),
    )

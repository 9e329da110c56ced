"""A quality classifier based on supervised subword embeddings (Joulin et al., 2016).

Words, character n-grams and word bigrams are hashed into a learned embedding table. Each document
is represented by the mean of its embeddings and classified by a softmax layer.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, size, xxhash64

from themeloom.functions.arrays import to_lists, to_numpy
from themeloom.llm.frames import column, sample_by_hash
from themeloom.llm.texts import (
    SpanHasher,
    encode,
    to_bytes_and_offsets,
    map_texts,
    mix_bits,
    split_words,
)
from themeloom.runtime import materialize, materialize_with_count

QUALITY_THRESHOLD = 0.3

_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training limits.

    The model is fitted on at most ``max_documents`` labelled documents, sampled by id hash and
    never truncated. Sampling stops early once their combined bucket count reaches ``max_features``.
    Training runs ``steps`` single-document updates, or more if needed to cover the whole sample.
    """

    buckets: int = 2**18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (3, 4)
    max_documents: int = 4000
    max_features: int = 8_000_000
    steps: int = 12_000
    learning_rate: float = 0.1
    seed: int = 0


class _Features(NamedTuple):
    """Hashed features of a text slice: subword buckets per distinct word, and bigram buckets."""

    text_of_word: np.ndarray
    form_of_word: np.ndarray
    form_of_subword: np.ndarray
    subword_buckets: np.ndarray
    text_of_pair: np.ndarray
    pair_buckets: np.ndarray


def _extract_features(texts: pa.Array, training: TrainingConfig) -> _Features:
    words = split_words(texts)
    vocab, word_ids = encode(words.values)
    padded_words = pc.binary_join_element_wise("<", vocab, ">", "")
    data, offsets = to_bytes_and_offsets(padded_words)
    hash_spans = SpanHasher(data)
    vocab_hashes = hash_spans(offsets[:-1], offsets[1:])
    # Every byte other than a UTF-8 continuation byte starts a character.
    char_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    char_word_ids = np.repeat(
        np.arange(len(vocab)), to_numpy(pc.utf8_length(padded_words))
    )
    subword_word_ids = [np.arange(len(vocab))]
    hashes = [mix_bits(vocab_hashes)]
    for length in training.ngram_lengths:
        end_word_ids = char_word_ids[length - 1 :]
        ngram_starts = np.flatnonzero(
            char_word_ids[: len(end_word_ids)] == end_word_ids
        )
        subword_word_ids.append(char_word_ids[ngram_starts])
        hashes.append(
            hash_spans(char_offsets[ngram_starts], char_offsets[ngram_starts + length])
        )

    bigram_starts = np.flatnonzero(words.owner[:-1] == words.owner[1:])
    left = vocab_hashes[word_ids[bigram_starts]]
    right = vocab_hashes[word_ids[bigram_starts + 1]]
    # All bigrams of two identical words share a bucket, so repetition is detected for any word.
    bigram_hashes = np.where(
        left == right, _REPEATED_WORD_BUCKET, mix_bits(left + mix_bits(right))
    )
    return _Features(
        words.owner,
        word_ids,
        np.concatenate(subword_word_ids),
        (np.concatenate(hashes) % training.buckets).astype(np.int32),
        words.owner[bigram_starts],
        (bigram_hashes % training.buckets).astype(np.int32),
    )


def _compute_bucket_frequencies(texts: pa.Array, training: TrainingConfig) -> pa.Array:
    """Return each text's distinct feature buckets and their relative frequencies."""
    features = _extract_features(texts, training)
    order = np.argsort(features.form_of_subword, kind="stable")
    vocab_size = features.form_of_word.max(initial=0) + 1
    buckets_by_word = to_lists(
        features.subword_buckets[order], features.form_of_subword[order], vocab_size
    )
    text_word_keys, word_counts = np.unique(
        features.text_of_word * vocab_size + features.form_of_word, return_counts=True
    )
    bucket_lists = buckets_by_word.take(text_word_keys % vocab_size)
    parent_indices = to_numpy(pc.list_parent_indices(bucket_lists))
    text_indices = np.concatenate(
        [text_word_keys[parent_indices] // vocab_size, features.text_of_pair]
    )
    buckets = np.concatenate([to_numpy(bucket_lists.flatten()), features.pair_buckets])
    text_bucket_keys, inverse = np.unique(
        text_indices * training.buckets + buckets, return_inverse=True
    )
    counts = np.bincount(
        inverse,
        np.concatenate(
            [word_counts[parent_indices], np.ones(len(features.pair_buckets))]
        ),
    )
    text_indices, buckets = np.divmod(text_bucket_keys, training.buckets)
    frequencies = counts / np.bincount(text_indices, counts)[text_indices]
    columns = (buckets.astype(np.int32), frequencies.astype(np.float32))
    return pa.StructArray.from_arrays(
        [to_lists(values, text_indices, len(texts)) for values in columns],
        ["buckets", "shares"],
    )


def _mean_over_features(
    texts: pa.Array, training: TrainingConfig, bucket_values: np.ndarray
) -> np.ndarray:
    """Average ``bucket_values`` over each text's features. Texts without words get zero."""
    features = _extract_features(texts, training)

    def sum_per_text(
        subword_weights: np.ndarray | None, bigram_weights: np.ndarray | None
    ) -> np.ndarray:
        word_sums = np.bincount(features.form_of_subword, subword_weights)[
            features.form_of_word
        ]
        text_sums = np.bincount(features.text_of_word, word_sums, len(texts))
        return text_sums + np.bincount(
            features.text_of_pair, bigram_weights, len(texts)
        )

    sums = sum_per_text(
        bucket_values[features.subword_buckets], bucket_values[features.pair_buckets]
    )
    return sums / np.maximum(sum_per_text(None, None), 1)


@dataclass(frozen=True)
class QualityModel:
    """Learned bucket embeddings (``vectors``) and the softmax layer over classes 0 and 1."""

    training: TrainingConfig
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the class 1 probability of a full text. Null and empty texts use only the bias."""
        # The output layer is linear, so it can be applied to the vectors before they are averaged.
        bucket_margins = spark.sparkContext.broadcast(
            self.vectors @ (self.output[1] - self.output[0])
        )
        training = self.training
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            margin = bias + _mean_over_features(texts, training, bucket_margins.value)
            return pa.array(np.exp(-np.logaddexp(0, -margin)))

        return map_texts(text, predict_proba, "double")


def _train_sgd(examples: pa.Table, training: TrainingConfig) -> QualityModel:
    """Minimise cross-entropy loss with stochastic gradient descent, one document per step."""
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    output_weights = np.linalg.qr(rng.standard_normal((training.dimensions, 2)))[
        0
    ].T.astype(np.float32)
    bias = np.zeros(2, np.float32)
    labels = to_numpy(examples["label"])
    steps = max(training.steps, len(labels))
    epochs = -(-steps // max(len(labels), 1))
    order = rng.permuted(
        np.tile(np.argsort(to_numpy(examples["draw"])), (epochs, 1)), axis=1
    )
    for step, row in enumerate(order.ravel()[:steps].tolist()):
        buckets, frequencies = (
            to_numpy(examples[name][row].values) for name in ("buckets", "shares")
        )
        active_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ active_embeddings
        logits = output_weights @ hidden + bias
        target = np.array([1 - labels[row], labels[row]], np.float32)
        learning_rate = training.learning_rate * (1 - step / steps)
        error = learning_rate * (target - np.exp(logits - np.logaddexp(*logits)))
        # Relative frequencies shrink with document length; rescale so long ones contribute equally.
        embeddings[buckets] = active_embeddings + np.outer(
            frequencies / (np.sum(frequencies**2) + 1e-3), error @ output_weights
        )
        output_weights += np.outer(error, hidden)
        bias += error
    return QualityModel(training, embeddings, output_weights, bias)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a binary quality classifier using only the document text.

    Null labels, labels other than 0 and 1, and labels with unknown or null ids are ignored. Rows
    are deduplicated by id, using the mean label and the first text in sort order. If there are no
    labelled documents, the model gives every text a score of 0.5.
    """
    texts = documents.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    labelled, num_labelled = materialize_with_count(
        labels.select(column(id_column), column(label_column).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .withColumn("draw", xxhash64(lit(training.seed), "id"))
    )
    sampled = sample_by_hash(labelled, training.max_documents, num_labelled)
    features = map_texts(
        "text",
        partial(_compute_bucket_frequencies, training=training),
        "struct<buckets: array<int>, shares: array<float>>",
        slice_bytes=512 * 1024,
    )
    examples = materialize(
        texts.join(broadcast(sampled), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("features", features)
        .select("draw", "label", "features.*")
    )
    feature_counts = sorted(examples.select("draw", size("buckets")).collect())
    offsets = accumulate((count for _, count in feature_counts), initial=0)
    selected_hashes = [
        id_hash
        for (id_hash, _), offset in zip(feature_counts, offsets)
        if offset < training.max_features
    ]
    return _train_sgd(
        examples.filter(col("draw") <= max(selected_hashes, default=0)).toArrow(),
        training,
    )


def classify_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if ``score >= threshold``.

    Each row is scored independently on its full text without a shuffle, so duplicate rows get equal
    scores and empty input gives empty output. Null text is scored as an empty string. Existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = documents.withColumn(
        "score", model.score(documents.sparkSession, column(text_column))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that ``classify_quality`` predicts as 1, preserving the input schema."""
    return documents.filter(
        model.score(documents.sparkSession, column(text_column)) >= threshold
    )

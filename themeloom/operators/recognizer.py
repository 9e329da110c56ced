"""A named entity recognizer trained on labelled essays, so new essays need no external recognizer.

Candidates are strings that were labelled repeatedly, plus other runs of capitalised words. Each
has one feature, its *cue*: the string itself for the former, the shape of the run for the latter.
The model is a table of cues with the fraction of their candidates that were labelled as names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    try_element_at,
    when,
    zip_with,
)

from themeloom.functions.text import WORD_CHARACTER
from themeloom.operators.names import (
    SPAN_COLUMNS,
    build_name_table,
    span_text,
    get_valid_spans,
    with_name_spans,
)
from themeloom.operators.sharing import join_skewed
from themeloom.runtime import materialize, materialize_with_count

MIN_LABELS = 2

_SPAN_KEY = ["response_id", *SPAN_COLUMNS]
_CUE_KEY = ["is_shape", "cue"]
_CAPITALISED_WORD_PATTERN = rf"\p{{Lu}}{WORD_CHARACTER}++"
_CAPITALISED_RUN_PATTERN = rf"(?<!{WORD_CHARACTER}){_CAPITALISED_WORD_PATTERN}(?: (?:of )?{_CAPITALISED_WORD_PATTERN})*"
_SENTENCE_END_PATTERN = r"(?U)[.!?][^\w.!?]*+\z"
_RUNS_TYPE = "array<struct<start_char: int, end_char: int, name: string>>"


def _with_capitalised_runs(df: DataFrame) -> DataFrame:
    """Add a ``runs`` column of capitalised word spans, with each span's shape as its ``name``."""
    # Prepend a full stop, at offset -1, so that the first word counts as a sentence start.
    text = concat(lit("."), "text")
    gaps = split(text, _CAPITALISED_RUN_PATTERN)
    runs = regexp_extract_all(text, lit(_CAPITALISED_RUN_PATTERN), 0)
    segments = zip_with(
        gaps, runs, lambda gap, run: struct(gap.alias("gap"), run.alias("run"))
    )

    def append_span(spans: Column, segment: Column) -> Column:
        previous_end = coalesce(try_element_at(spans, lit(-1))["end_char"], lit(-1))
        start = previous_end + length(segment["gap"])
        position = when(
            segment["gap"].rlike(_SENTENCE_END_PATTERN), "opening"
        ).otherwise("within")
        shape = format_string(
            "%d words %s a sentence", size(split(segment["run"], " ")), position
        )
        span = struct(start, start + length(segment["run"]), shape)
        return concat(spans, array(span).cast(_RUNS_TYPE))

    matches = F.filter(segments, lambda segment: segment["run"].isNotNull())
    return df.withColumn(
        "runs", aggregate(matches, array().cast(_RUNS_TYPE), append_span)
    )


def _find_candidates(texts: DataFrame, known_names: DataFrame) -> DataFrame:
    with_spans = with_name_spans(
        texts.select("response_id", "text"), build_name_table(known_names)
    )
    overlaps_name = (
        "exists(spans, s -> s.start_char < r.end_char AND r.start_char < s.end_char)"
    )
    return (
        _with_capitalised_runs(with_spans)
        .withColumn(
            "found", expr(f"concat(spans, filter(runs, r -> NOT {overlaps_name}))")
        )
        .selectExpr("*", "posexplode_outer(found) AS (number, span)")
        .filter("span IS NOT NULL")
        .selectExpr(
            "response_id", "text", "span.*", "number >= size(spans) AS is_shape"
        )
        .select(
            *_SPAN_KEY, "is_shape", col("name").alias("cue"), span_text().alias("name")
        )
    )


def _get_labelled_spans(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Return labelled spans with their text and whether they align with word boundaries."""
    char_before = expr("if(start_char = 0, '', substring(text, start_char, 1))")
    char_after = expr("substring(text, end_char + 1, 1)")
    whole_words = ~concat(char_before, char_after).rlike(WORD_CHARACTER)
    return get_valid_spans(texts, entity_spans).select(
        *_SPAN_KEY, "kind", span_text().alias("name"), whole_words.alias("whole_words")
    )


def get_reviewed_texts(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Return the texts processed by the external recognizer, including those with no entities."""
    reviewed_ids = (
        entity_spans.filter("spans IS NOT NULL").select("response_id").distinct()
    )
    return texts.join(reviewed_ids, "response_id", "left_semi")


def learn_recognizer(texts: DataFrame, entity_spans: DataFrame) -> DataFrame:
    """Learn each cue's ``confidence``, its most frequent ``kind`` and whether it is ``accepted``.

    Accepting a candidate improves F1 when its probability of being a name exceeds F1 / 2 (Lipton,
    Elkan and Naryanaswamy 2014). The threshold uses the F1 of matching known names only.
    """
    reviewed = materialize(get_reviewed_texts(texts, entity_spans))
    labels, label_count = materialize_with_count(
        _get_labelled_spans(reviewed, entity_spans)
    )
    known_names = (
        labels.filter("whole_words")
        .groupBy("name")
        .count()
        .filter(col("count") >= MIN_LABELS)
    )
    cues = materialize(
        _find_candidates(reviewed, known_names)
        .join(labels.selectExpr(*_SPAN_KEY, "kind", "true AS hit"), _SPAN_KEY, "left")
        .groupBy(*_CUE_KEY, "kind")
        .agg(count("*").alias("candidates"), count("hit").alias("hits"))
        .groupBy(*_CUE_KEY)
        .agg(
            F.sum("candidates").alias("candidates"),
            F.sum("hits").alias("hits"),
            expr("min_by(kind, struct(kind IS NULL, -hits, kind)) AS kind"),
        )
    )
    prediction_count, true_positives = (
        cues.filter("NOT is_shape").agg(F.sum("candidates"), F.sum("hits")).first()
    )
    threshold = (
        true_positives / (prediction_count + label_count) if prediction_count else 0.5
    )
    # Laplace smoothing avoids overconfidence in cues seen only once or twice.
    confidence = (col("hits") + 1) / (col("candidates") + 2)
    return cues.withColumns(
        {
            "confidence": confidence,
            "accepted": (confidence > threshold) & (col("hits") > 0),
        }
    )


def recognize_names(texts: DataFrame, recognizer: DataFrame) -> DataFrame:
    """Predict non-overlapping spans, one per row, with ``name``, ``kind`` and ``confidence``."""
    known_names = recognizer.filter("NOT is_shape").selectExpr("cue AS name")
    accepted = recognizer.filter("accepted")
    predictions = join_skewed(
        _find_candidates(texts, known_names), accepted, _CUE_KEY, "candidates"
    )
    return predictions.select(*_SPAN_KEY, "name", "kind", "confidence")


def evaluate_predictions(
    predictions: DataFrame, texts: DataFrame, entity_spans: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 of the predictions on the reviewed texts."""
    return compare_spans(
        get_reviewed_texts(predictions, entity_spans),
        get_valid_spans(texts, entity_spans),
    )


def compare_spans(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 against the labels, requiring exact offset matches."""
    predicted_spans = predictions.select(*_SPAN_KEY, lit(1).alias("mark"))
    return predicted_spans.join(
        labels.select(*_SPAN_KEY, lit(1).alias("label")), _SPAN_KEY, "full"
    ).selectExpr(
        "try_divide(count(mark * label), count(mark)) AS precision",
        "try_divide(count(mark * label), count(label)) AS recall",
        "try_divide(2 * count(mark * label), count(mark) + count(label)) AS f1",
    )

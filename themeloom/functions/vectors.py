"""Column expressions over numeric arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    collect_list,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

_HASH_RANGE = 2**40


def embedding_error_reason(embedding: Column | str, expected_size: int) -> Column:
    """Return the validation error: 'missing', 'wrong_size', 'not_finite' or 'null_number'.

    The result is null for an embedding of exactly ``expected_size`` finite values.
    """
    # Spark sorts NaN above infinity, and array_contains returns null when there is no match and
    # the array contains a null.
    is_non_finite = (array_max(embedding) >= float("inf")) | (
        array_min(embedding) == float("-inf")
    )
    return (
        when(isnull(embedding), "missing")
        .when(F.size(embedding) != expected_size, "wrong_size")
        .when(is_non_finite, "not_finite")
        .when(
            array_contains(embedding, lit("NaN").cast("float")).isNull(), "null_number"
        )
    )


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two arrays in double precision."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def hashed_uniforms(key: Column | str, size: int, seed: int) -> Column:
    """Generate ``size`` deterministic pseudorandom values in (0, 1) from a key and a seed."""

    def hash_to_uniform(index: Column) -> Column:
        return (pmod(xxhash64(key, index, lit(seed)), _HASH_RANGE) + 0.5) / _HASH_RANGE

    return transform(sequence(lit(1), lit(size)), hash_to_uniform)


def collect_ordered_list(value_col: str, order_col: str) -> Column:
    """Aggregate values into a list sorted by ascending ``order_col``; group size must be bounded."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]

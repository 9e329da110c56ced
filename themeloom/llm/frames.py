"""Join, sampling and literal table helpers shared by the corpus operators, without Python UDFs."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, inline, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from themeloom.operators.sharing import measure_for_broadcast


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan as a literal."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def joinable(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size allows."""
    materialized, can_broadcast = measure_for_broadcast(df)
    return broadcast(materialized) if can_broadcast else materialized


def sample_by_hash(df: DataFrame, sample_size: int, num_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` of ``num_rows`` rows by the lowest 64-bit hashes in ``draw``.

    Hashes well above the expected cutoff are filtered out map-side, so the number of rows gathered
    for the final sort does not grow with the number of tasks.
    """
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 30) / max(num_rows, 1)
    candidates = df.filter(col("draw") <= min(int(fraction * 2**64) - 2**63, 2**63 - 1))
    return candidates.orderBy("draw").limit(sample_size)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup table with one row per join key.

    Rows are salted with a hash of their keys and int, bigint and string columns. Lookup rows are
    replicated only for the salts that occur, so hot keys are spread across all tasks without
    inflating rare keys.
    """
    salt_column = unique_column_name(df, "salt")
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_columns = (
        column(name)
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "string")
    )
    salted = df.withColumn(
        salt_column, pmod(xxhash64(*keys, *hash_columns), lit(num_salts))
    )
    salted_lookup = (
        salted.select(*keys, salt_column).distinct().join(lookup, list(keys))
    )
    value_columns = [name for name in lookup.columns if name not in keys]
    return salted.join(salted_lookup, [*keys, salt_column], "left").select(
        *map(column, df.columns), *value_columns
    )

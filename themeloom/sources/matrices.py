"""Text formats for the sparse corpus matrix and square matrices, for tools outside Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join

from themeloom.functions.vectors import collect_ordered_list
from themeloom.runtime import counted, create_small_df
from themeloom.sources import files
from themeloom.sources.store import Store, Version

HEADER_FILE = "_header.mtx"

_CELL_SCHEMA = "matrix_row bigint, matrix_column bigint, occurrences int"
_BANNER = "%%MatrixMarket matrix coordinate integer general"


def save_coordinates(
    store: Store, dataset: str, entries: DataFrame, shape: tuple[int, int]
) -> Version:
    """Write a sparse matrix as (row, column, count) lines with 1-based indices.

    The header is stored in a separate file so that tasks can write in parallel. Concatenating the
    header and the part files produces a Matrix Market file.
    """

    def write(path: str) -> dict:
        lines, observation = counted(
            entries.select("matrix_row", "matrix_column", "occurrences")
        )
        lines.write.csv(path, sep=" ")
        header = f"{_BANNER}\n{shape[0]} {shape[1]} {observation.get['rows']}\n"
        files.write_text(store.spark, f"{path}/{HEADER_FILE}", header)
        return {**observation.get, "shape": shape}

    return store.publish(dataset, write)


def read_coordinates(version: Version) -> DataFrame:
    """Read the non-zero entries written by ``save_coordinates``."""
    return version.spark.read.csv(version.path, _CELL_SCHEMA, sep=" ", mode="FAILFAST")


def save_square_matrix(
    store: Store, dataset: str, entries: DataFrame, size: int
) -> Version:
    """Write (row, column, value) entries as a tab-separated matrix with a '#' shape header.

    Concatenating the part files in name order produces the full matrix.
    """
    values = array_join(
        collect_ordered_list("value", "column").cast("array<string>"), "\t"
    )
    rows = (
        entries.toDF("row", "column", "value").groupBy("row").agg(values.alias("line"))
    )
    header_df = create_small_df(
        store.spark, [(None, f"#{size}\t{size}")], "row int, line string"
    )

    def write(path: str) -> dict:
        header_df.union(rows).orderBy("row").select("line").write.text(path)
        return {"shape": [size, size]}

    return store.publish(dataset, write)

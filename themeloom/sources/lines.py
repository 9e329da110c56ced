"""UTF-8 text files with one document or sentence per line, for tools that read plain text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)

from themeloom.functions.text import (
    BYTE_ORDER_MARK,
    escape_line_breaks,
    unescape_line_breaks,
    words,
)
from themeloom.operators.ordering import ROW_OFFSET_BITS
from themeloom.operators.sharing import measure_for_broadcast
from themeloom.runtime import counted
from themeloom.sources import files
from themeloom.sources.store import Store, Version


def save_lines(
    store: Store, dataset: str, df: DataFrame, text_col: Column | str
) -> Version:
    """Write one line per row, escaping line feeds, and record the row count in the version."""
    line = col("line")
    # Readers strip a file's leading BOM, so add a second one if the first line starts with a BOM.
    is_first_line = monotonically_increasing_id() % 2**ROW_OFFSET_BITS == 0
    needs_extra_bom = is_first_line & line.startswith(BYTE_ORDER_MARK)
    output_line = when(needs_extra_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )

    def write(path: str) -> dict:
        lines, observation = counted(
            df.select(escape_line_breaks(text_col).alias("line")).select(output_line)
        )
        lines.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")
        return observation.get

    return store.publish(dataset, write)


def read_lines(spark: SparkSession, path: str, unescape: bool = False) -> DataFrame:
    """Read each LF-delimited ``line`` and its ``tokens``; ``unescape`` restores escaped LFs."""
    line = unescape_line_breaks("value") if unescape else col("value")
    lines = spark.read.text(path, lineSep="\n").select(line.alias("line"))
    return lines.withColumn("tokens", words("line"))


def save_grouped_text(
    store: Store,
    dataset: str,
    sorted_df: DataFrame,
    group_col: str,
    order_col: str,
    text_col: str,
) -> Version:
    """Write each group's texts, separated by spaces, to its own partition folder.

    ``sorted_df`` must be range-partitioned and sorted by ``group_col`` and ``order_col``, so that
    multiple tasks can write one group and reading its files in name order preserves text order.
    """

    def write(path: str) -> dict:
        last_keys, can_broadcast = measure_for_broadcast(
            sorted_df.groupBy(group_col).agg(F.max(order_col).alias(order_col))
        )
        last_keys = broadcast(last_keys) if can_broadcast else last_keys
        leading_rows = sorted_df.join(last_keys, [group_col, order_col], "left_anti")
        # Only a broadcast join preserves the range partitioning.
        sort_rows = (
            leading_rows.sortWithinPartitions if can_broadcast else leading_rows.orderBy
        )
        sort_rows(group_col, order_col).select(group_col, text_col).write.partitionBy(
            group_col
        ).text(path, lineSep=" ")
        # Spark appends the separator to every row, so write each group's last text separately.
        last_rows = sorted_df.join(last_keys, [group_col, order_col], "left_semi").hint(
            "rebalance"
        )
        for row in last_rows.toLocalIterator():
            files.write_text(
                store.spark,
                f"{path}/{group_col}={row[group_col]}/part-last.txt",
                row[text_col],
            )
        return {}

    return store.publish(dataset, write)

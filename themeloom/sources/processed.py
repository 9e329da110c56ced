"""Save and load the processed table as CSV, Parquet or both, partitioned by data split."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from themeloom.operators.columns import ColumnSpec
from themeloom.runtime import counted
from themeloom.sources import files
from themeloom.sources.store import Store, Version
from themeloom.sources.tables import repartition_small_input

FORMATS = ("parquet", "csv")
PROCESSED = "processed"
SPECIFICATION_FILE = "columns.json"

_SPLIT = "data_split"
# These options round-trip quotes, backslashes, CR, LF, NUL and leading or trailing whitespace.
_LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def check_formats(formats: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``formats`` is empty or contains an unsupported format."""
    if not formats or not set(formats) <= set(FORMATS):
        raise ValueError(f"choose at least one format among {FORMATS}, not {formats!r}")


def save_processed(
    store: Store,
    df: DataFrame,
    column_specs: Sequence[ColumnSpec],
    formats: Sequence[str] = ("parquet",),
) -> Version:
    """Save the table in each requested format, with its column specs in a JSON sidecar file."""
    check_formats(formats)
    specs = [
        replace(spec, source=None) for spec in column_specs if spec.name in df.columns
    ]
    column_names = [spec.name for spec in specs]

    def write(path: str) -> dict:
        output_df, observation = counted(df.select(*column_names))
        if "parquet" in formats:
            output_df.write.partitionBy(_SPLIT).parquet(f"{path}/parquet")
            output_df = store.spark.read.schema(output_df.schema).parquet(
                f"{path}/parquet"
            )
        if "csv" in formats:
            output_df.write.partitionBy(_SPLIT).options(**_LOSSLESS_CSV).csv(
                f"{path}/csv"
            )
        specs_json = json.dumps([asdict(spec) for spec in specs], indent=1)
        files.write_text(store.spark, f"{path}/{SPECIFICATION_FILE}", specs_json)
        return {
            **observation.get,
            "formats": [name for name in FORMATS if name in formats],
        }

    return store.publish(PROCESSED, write)


def load_processed(
    store: Store,
    split: str | None = None,
    copy: str | None = None,
    spread: bool = False,
) -> DataFrame:
    """Load the table, or one split's partition, using the saved column specs as the schema.

    ``copy`` selects the format to read; by default Parquet is preferred.
    """
    version = store.current(PROCESSED)
    copy = copy or version.notes["formats"][0]
    if copy not in version.notes["formats"]:
        raise FileNotFoundError(f"{version.path} has no {copy} copy")
    specs_json = files.read_text(store.spark, f"{version.path}/{SPECIFICATION_FILE}")
    specs = [ColumnSpec(**fields) for fields in json.loads(specs_json)]
    reader = store.spark.read.schema(
        ", ".join(f"`{spec.name}` {spec.dtype}" for spec in specs)
    )
    if copy == "csv":
        # Any string equal to nullValue is read as null, so use a sentinel that cannot occur.
        reader = reader.options(**_LOSSLESS_CSV, nullValue=uuid.uuid4().hex)
    df = reader.format(copy).load(f"{version.path}/{copy}")
    if spread:
        df = repartition_small_input(df, version.path)
    if split is not None:
        df = df.filter(col(_SPLIT) == split)
    return df.select(
        *(col(s.name).alias(s.name, metadata={"kind": s.kind}) for s in specs)
    )

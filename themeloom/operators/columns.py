"""Column specifications for renaming, casting and dropping the columns of a source table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from themeloom.functions.parsing import parse_date, parse_id, parse_year

_TEXT_PARSERS = {"id": parse_id, "year": parse_year, "date": parse_date}


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of a single column.

    ``kind`` is the semantic type: 'id', 'year', 'date', 'freetext', 'category' or 'numeric'.
    ``source`` is the column name in the source table, if it differs from ``name``.
    """

    name: str
    kind: str
    dtype: str
    source: str | None = None
    drop: bool = False

    def typed(self, source_type: str, strict: bool) -> Column:
        """Cast and rename the source column. Invalid values become null, or raise if ``strict``."""
        raw = col(f"`{self.source or self.name}`")
        parser = _TEXT_PARSERS.get(self.kind) if source_type == "string" else None
        value = (parser(raw) if parser else raw).try_cast(self.dtype)
        if strict:
            message = concat(lit(f"not a valid {self.name}: "), raw.cast("string"))
            value = when(raw.isNotNull(), coalesce(value, raise_error(message)))
        return value.alias(self.name, metadata={"kind": self.kind})


def apply_specification(
    df: DataFrame, column_specs: Sequence[ColumnSpec], strict: bool = False
) -> DataFrame:
    """Select, rename and cast the specified columns, storing their kind as column metadata."""
    dtypes = dict(df.dtypes)
    selected = [spec for spec in column_specs if not spec.drop]
    missing = sorted({spec.source or spec.name for spec in selected} - set(dtypes))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(
        *(spec.typed(dtypes[spec.source or spec.name], strict) for spec in selected)
    )


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns that ``apply_specification`` tagged with ``kind``."""
    return [field.name for field in df.schema if field.metadata.get("kind") == kind]

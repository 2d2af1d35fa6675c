"""Apply a Python function to the Arrow batches of a few named columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_columns(
    df: DataFrame,
    columns: list[str],
    schema: str | StructType,
    function: Callable[..., Iterable[tuple]],
) -> DataFrame:
    """Rows that ``function`` makes from each batch of ``columns``.

    ``function`` gets one Python list per column and yields output rows as
    tuples in the order of ``schema``. Other columns of ``df`` are not read.
    Output goes out in batches of bounded size, so a batch of long texts does
    not have to fit in memory twice.
    """
    kind = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = list(function(*[part.column(i).to_pylist() for i in range(part.num_columns)]))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow.types, strict=True)], schema=arrow
                    )

    return df.select(*columns).mapInArrow(run, kind)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most_bytes`` each, one row at least."""
    step = max(1, int(batch.num_rows * most_bytes / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def kind_of(df: DataFrame, column: str) -> str:
    """The SQL type of a column, to carry it through unchanged."""
    return df.schema[column].dataType.simpleString()

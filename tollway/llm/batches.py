"""Adding columns to a table with a function over Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tollway.session import ship_package


def add_columns(
    df: DataFrame,
    source: str,
    make: Callable[[], Callable[[pa.Array], list]],
    fields: list[StructField],
    drop_source: bool = False,
) -> DataFrame:
    """``df`` with ``fields`` computed from the column ``source``.

    ``make`` runs once per task and returns a function from an Arrow array of
    the source column to one array (or list) per field. Input columns named
    like a new field are replaced; ``drop_source`` leaves the source column
    out, so that a long text isn't sent back to the JVM.
    """
    ship_package(df.sparkSession)
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new and not (drop_source and f.name == source)]
    names = [f.name for f in kept]
    read = list(dict.fromkeys([*names, source]))
    out_names = [*names, *(f.name for f in fields)]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = compute(batch.column(source))
            made = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *made], out_names)

    quoted = [df["`" + n.replace("`", "``") + "`"] for n in read]
    return df.select(*quoted).mapInArrow(run, StructType([*kept, *fields]))


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text gives no bytes."""
    return [b or b"" for b in texts.cast(pa.binary()).to_pylist()]

"""Apply a Python function to each *large* row, such as a file or a request, and emit Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_BYTES = 8 << 20

# Takes a row as a dict and yields each output row's values with their approximate size in bytes.
Expander = Callable[[dict], Iterator[tuple[tuple, int]]]


def expand_rows(
    df: DataFrame,
    expand: Expander,
    schema: str,
    drop_columns: Sequence[str] = (),
    to_array: Callable[[Sequence, pa.DataType], pa.Array] = pa.array,
) -> DataFrame:
    """Flat-map each row through ``expand``, which yields rows matching ``schema``.

    Input columns are copied to each output row, except those in ``drop_columns`` or ``schema``. Output
    is flushed to Spark every few megabytes, regardless of how much a single row yields.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough = [
        name for name in df.columns if name not in (*drop_columns, *added_schema.names)
    ]
    output_names = passthrough + added_schema.names
    arrow_types = to_arrow_schema(added_schema).types

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], outputs: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [batch[name].take(source_indices) for name in passthrough]
        return pa.record_batch(
            passthrough_arrays + list(map(to_array, zip(*outputs), arrow_types)),
            output_names,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, outputs, pending_bytes = [], [], 0
            for index, row in enumerate(batch.to_pylist()):
                for output, size_bytes in expand(row):
                    source_indices.append(index)
                    outputs.append(output)
                    pending_bytes += size_bytes
                    if pending_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, source_indices, outputs)
                        source_indices, outputs, pending_bytes = [], [], 0
            if outputs:
                yield build_batch(batch, source_indices, outputs)

    return df.mapInArrow(
        expand_batches,
        StructType([df.schema[name] for name in passthrough] + added_schema.fields),
    )

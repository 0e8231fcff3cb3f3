"""Helpers for running Arrow array functions in Spark tasks on size-bounded slices of text."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from dormer.llm.buffers import iter_bounded_slices, get_list_offsets, get_utf8_buffers

type ArrayFunction = Callable[[pa.Array], pa.Array]

# Array functions need tens of bytes of working memory per input byte.
SLICE_SIZE = 2 << 20

# Per-row overhead in an output batch, excluding the payload.
_ROW_BYTES = 512


def sanitize_text_column(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def apply_arrow_udf(
    column: Column,
    function: ArrayFunction,
    return_type: pa.DataType,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply an Arrow array function to a column as a UDF that returns `return_type`.

    Only this column leaves the JVM, and the function receives it in slices from `iter_slices`. The
    function is broadcast, so each worker deserializes its model once and reuses caches across tasks.
    """
    broadcast_fn = SparkSession.active().sparkContext.broadcast(
        _PickleByValue(function)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield broadcast_fn.value(batch[row_slice])
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(column)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Iterate over row slices containing at most `size` bytes of text or list elements.

    An oversized row gets its own slice. Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    is_list = pa.types.is_list(values.type)
    return iter_bounded_slices(
        get_list_offsets(values) if is_list else get_utf8_buffers(values).offsets, size
    )


def build_struct_array(
    struct_type: pa.StructType, *field_values: Sequence
) -> pa.StructArray:
    """Build a struct array of the given type from one sequence of values per field."""
    arrays = [
        pa.array(values, field.type)
        for field, values in zip(struct_type, field_values, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def generate_rows(
    df: DataFrame,
    row_generator: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
    payload: str | None = None,
) -> DataFrame:
    """Run a row generator on each partition, flushing a batch whenever it reaches `SLICE_SIZE`.

    `payload` names the column of bytes or NumPy arrays that counts toward the batch size. The
    generator is broadcast in the same way as the function in `apply_arrow_udf`.
    """
    broadcast_fn = df.sparkSession.sparkContext.broadcast(_PickleByValue(row_generator))

    def generate_batches(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in broadcast_fn.value(partition):
            rows.append(row)
            batch_bytes += _ROW_BYTES + (
                memoryview(row[payload]).nbytes if payload else 0
            )
            if batch_bytes >= SLICE_SIZE:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(generate_batches, from_arrow_schema(schema))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = get_unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def get_unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted = f"_{wanted}"
    return wanted


class _PickleByValue:
    """Unpickles as the wrapped object, classes included; a plain broadcast pickles them by name."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)

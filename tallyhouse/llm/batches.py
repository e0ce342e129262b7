"""Helpers for running vectorized code on executors over size-limited slices of Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import split_by_weight
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.sources.files import Folder
from tallyhouse.sources.workspace import new_scratch_path

SLICE_BYTES = 2 * 2**20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_contexts_with_package = weakref.WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    _contexts_with_package.add(spark.sparkContext)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``get_string_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_bounded_slices(
    batches: Iterable[Batch], max_size: int = SLICE_BYTES, column: str | None = None
) -> Iterator[Batch]:
    """Split arrays, or record batches sized by ``column``, into slices of at most ``max_size`` bytes or list elements.

    An oversized value gets its own slice.
    """
    for batch in batches:
        values = batch if column is None else batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in split_by_weight(sizes.fill_null(0).to_numpy(), max_size):
            yield batch.slice(start, stop - start)


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    schema: str,
    compute: Callable[[pa.Array], dict],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` returns by name for each slice of ``input_column``.

    Only ``input_column`` is sent to Python, and there is no shuffle. All rows and columns are preserved,
    except that a new column replaces an existing one with the same name.
    """
    ship_package_to_executors(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def compute_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in iter_bounded_slices(arrays, slice_bytes):
            columns = compute(values)
            field_arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(field_arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic; otherwise a later filter on its result would be pushed down and evaluate it twice.
    compute_udf = arrow_udf(compute_slices, return_type).asNondeterministic()
    return with_struct_fields(df, compute_udf(input_column), return_type.names)

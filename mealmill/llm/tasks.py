"""Run NumPy functions on executors over size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import mealmill
from mealmill.session import as_schema
from mealmill.sources import storage
from mealmill.sources.scratch import OwnedFolder, get_shared_folder

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 2 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "mealmill-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including replacements for lost executors."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    package_dir = Path(mealmill.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{OwnedFolder(spark, get_shared_folder(spark)).path}/{_ARCHIVE}"
    storage.create_file_atomically(spark, path, buffer.getvalue())
    sc.addPyFile(storage.qualify_path(spark, path))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` bytes or list items in ``column``.

    Rows are never split, so memory use is bounded by the slice size plus the longest text.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (sizes.cumsum() - sizes) // SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns.

    Spark's default 64 MB batches are held in several off-heap copies. If the session has no batch
    size configured, ``BATCH_BYTES`` is set and left in place, as the DataFrame is evaluated lazily.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for columns in map_fn(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    compute_fn: Callable[..., Sequence],
    added_schema: str,
    inputs: Sequence[str] = ("text",),
    drop_inputs: bool = False,
) -> DataFrame:
    """Add the columns in ``added_schema`` by applying ``compute_fn`` to the input columns.

    Columns with the same name are replaced. ``drop_inputs`` avoids sending inputs back to the JVM.
    """
    added_fields = as_schema(added_schema).fields
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in inputs]
    dropped_names = {field.name for field in added_fields} | set(
        inputs if drop_inputs else ()
    )
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in dropped_names
    ]

    def compute_batches(batches):
        for batch in slice_batches(batches, input_indices[0]):
            yield [
                *map(batch.column, passthrough_indices),
                *compute_fn(*map(batch.column, input_indices)),
            ]

    # Rename columns by position to support duplicate names and names containing dots.
    positional_df = df.toDF(*[f"_{i}" for i in range(len(names))])
    passthrough_fields = [
        StructField(f"_{i}", df.schema[i].dataType) for i in passthrough_indices
    ]
    result_df = map_batches(
        positional_df, compute_batches, StructType([*passthrough_fields, *added_fields])
    )
    return result_df.toDF(
        *[df.columns[i] for i in passthrough_indices], *as_schema(added_schema).names
    )

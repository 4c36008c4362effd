"""Apply Arrow functions to a DataFrame in batches of a few megabytes of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.documents import temp_column_name
from ledgerloom.llm.kernels.ragged import run_offsets
from ledgerloom.runtime.workspace import create_workspace

Columns = Mapping[str, object]

SLICE_BYTES = 1 << 20
# Fixed cost added to each row's text size, so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 256

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-modules.zip"
_distribution_lock = threading.Lock()


def map_batches(
    rows: DataFrame, function: Callable[[Iterator], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each partition's record batches to any number of results, each holding the ``schema`` columns by name."""
    _distribute_modules(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: _to_record_batches(function(batches), arrow_schema), schema
    )


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to batches bounded by ``text`` size, producing the columns of ``schema``."""
    return map_batches(
        rows, lambda batches: map(function, split_batches_by_text_size(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    key_cols: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by the integer ``key_cols`` and apply ``function`` to each group, producing the columns of ``schema``.

    The caller must bound the group size. Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """
    sorted_df = rows.repartition(*key_cols).sortWithinPartitions(*key_cols)
    return map_batches(
        sorted_df,
        lambda batches: map(function, rebatch_by_keys(batches, key_cols)),
        schema,
    )


def with_derived_columns(
    rows: DataFrame,
    input_cols: Sequence[Column | str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Add or replace the columns of ``schema``, computed row-wise from ``input_cols``, which must include ``text``."""
    _distribute_modules(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def compute_columns(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = split_batches_by_text_size(
            map(pa.RecordBatch.from_struct_array, struct_arrays)
        )
        yield from (
            batch.to_struct_array()
            for batch in _to_record_batches(map(function, slices), arrow_schema)
        )

    result_col = temp_column_name()
    result_df = rows.withColumn(
        result_col, F.arrow_udf(compute_columns, return_type)(F.struct(*input_cols))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, not counting its first row."""
    for batch in batches:
        text_sizes = (
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
        )
        offsets = run_offsets(np.cumsum(text_sizes + _ROW_OVERHEAD_BYTES) // max_bytes)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield batch[start:end]


def rebatch_by_keys(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. The input must be sorted by the integer ``key_cols``."""

    def iter_keyed_slices():
        for batch in batches:
            key_arrays = [batch[key_col].to_numpy() for key_col in key_cols]
            offsets = run_offsets(*key_arrays)
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                yield [key_array[start] for key_array in key_arrays], batch[start:end]

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a task's results as record batches, then release unused Arrow memory, since workers outlive tasks."""
    for columns in results:
        yield pa.RecordBatch.from_arrays(
            [columns[name] for name in arrow_schema.names], schema=arrow_schema
        )
    pa.default_memory_pool().release_unused()


def _distribute_modules(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, unless it was imported from an archive."""
    sc = spark.sparkContext
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
        folder = create_workspace(spark, "modules")
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile((folder / _ARCHIVE_NAME).uri())

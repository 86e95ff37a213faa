"""Arrow UDF helpers for applying NumPy functions to a text column in chunks of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cartcast.session import make_scratch_path
from cartcast.sources.folders import Folder

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `size` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    start_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(start_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to `text` in chunks, producing one value per row. Nulls are passed as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return make_arrow_udf(apply_in_chunks, return_type)(F.coalesce(text, F.lit("")))


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF, marked nondeterministic only to stop filters from re-evaluating it."""
    prepare_workers()
    return F.arrow_udf(func, return_type).asNondeterministic()


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.record_batch(dict(fields)).to_struct_array()


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def prepare_workers() -> None:
    """Make cartcast importable in the active session's Python workers, wherever they run.

    Arrow batches use off-heap memory, so also limit them to about one chunk unless the session already sets a limit.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, files("cartcast"), "cartcast")
    folder = Folder(spark, make_scratch_path(spark, "package"))
    archive_name = f"cartcast-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    context.addPyFile((folder / archive_name).uri())


def _add_sources(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

"""Getting this library and its models to a cluster's Python workers, and keeping those small."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import larder
from larder.scratch import scratch_path
from larder.sources.folders import Folder

# A batch is held several times over outside the JVM's heap, in buffers that double as they grow
# and are kept afterwards. So this is just under a power of two. Spark's own limit is 64 MB.
BATCH_BYTES = 1_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Give tasks this library, and small batches unless the session has chosen their size."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable also on machines where it is not installed."""
    package = Path(larder.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as files:
        for module in sorted(package.rglob("*.py")):
            files.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder, name = f"{scratch_path(spark, 'library')}.zip".rsplit("/", 1)
    Folder(spark, folder).publish(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{Folder(spark, folder).uri()}/{name}")


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model, whose size must not depend on the corpus, with the code that it needs."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def tidy[Batch](
    task: Callable[[Iterator[Batch]], Iterator[Batch]],
) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """Make a task hand freed memory back to the system when it starts and when it ends.

    Workers outlive their tasks. Each would otherwise stay as large as in its most demanding one,
    also while the JVM needs the room for a later stage.
    """

    @wraps(task)
    def tidy_task(batches: Iterator[Batch]) -> Iterator[Batch]:
        _release_memory()
        yield from task(batches)
        _release_memory()

    return tidy_task


def arrow_udf_with_cleanup(
    returns: str,
) -> Callable[[Callable[[pa.Array], pa.Array]], Callable[..., Column]]:
    """Like `arrow_udf` for a function of one column, but in `tidy` tasks."""

    def decorate(work: Callable[[pa.Array], pa.Array]) -> Callable[..., Column]:
        def task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(work, batches)

        task.__name__ = work.__name__
        return arrow_udf(tidy(task), returns)

    return decorate


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # numpy and the tokenizers allocate through the C library; only the GNU one has this call.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)

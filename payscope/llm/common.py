"""Helpers shared by the corpus jobs: reading, storing and per-text columns."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Upper-case ASCII letters in lower case, all other bytes unchanged.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The same, with every ASCII byte that is no letter or digit turned into a space.
ALNUM_LOWER = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER)

#: Texts handed to a worker function at once.
TEXTS_PER_CALL = 256

#: The folders that ``stored`` made in this run, by the table read back from each.
folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Only a session without that setting (a local one) gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def hand_over_little(spark: SparkSession) -> None:
    """Let the session pass rows to Python workers in batches of a few megabytes.

    Texts are much longer than the values that Spark's default batch of 10,000
    rows is meant for, and each task holds its batch several times.
    """
    for key, value in (("maxRecordsPerBatch", "2000"), ("maxBytesPerBatch", "8m")):
        spark.conf.set(f"spark.sql.execution.arrow.{key}", value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    Cuts the lineage so that a lost executor costs a file read instead of the
    work before it, and lets several later steps share one computation. The
    planner also learns the table's size, on which it bases its broadcasts.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    hand_over_little(spark)
    df.write.parquet(path)
    # Executors delete the rows that were moved for a finished job once the driver forgets the job.
    spark.sparkContext._jvm.System.gc()
    back = spark.read.schema(df.schema).parquet(path)
    folders[back] = path
    return back


def discard(*tables: DataFrame) -> None:
    """Delete what ``stored`` wrote for ``tables``; nothing that is still to be computed may read them."""
    for df in tables:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folders.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(column: str = "text") -> Column:
    """The whole text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def text_columns(df: DataFrame, keep: Sequence[str], fields: str,
                 make: Callable[[], Callable[[list[bytes]], list]]) -> DataFrame:
    """The columns ``keep`` of ``df``, and ``fields`` computed from each whole text.

    ``make`` is called once per task and returns a function from a list of
    texts (UTF-8 bytes, null as empty) to one sequence of values per field, so
    a task can keep a cache. Other columns of ``df`` are ignored.
    """
    hand_over_little(df.sparkSession)
    added = StructType.fromDDL(fields)
    source = df.select(*keep, text_bytes().alias("__text"))
    schema = StructType([f for f in source.schema.fields if f.name != "__text"] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                made = work(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[:-1] + [pa.array(v, t) for v, t in zip(made, types, strict=True)],
                    names=names)

    return source.mapInArrow(run, schema)

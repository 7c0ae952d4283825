"""Stored Parquet tables and scratch space, on any file system that Spark can reach."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
# A job property, so that concurrent jobs each have their own scope and threads inherit their caller's.
SCOPE_PROPERTY = "tillcast.scratch.scope"
# For tables with a row per sale: smaller than the default Snappy, and as fast to write.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def join_path(folder: str, *names: str) -> str:
    """Join path parts without disturbing a URI scheme."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``."""
    filesystem, location = _get_fs_and_path(spark, path)
    return filesystem.exists(location)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end. Spark adds the marker after the last file is in place."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """The names directly inside ``folder``; none if it does not exist."""
    filesystem, location = _get_fs_and_path(spark, folder)
    if not filesystem.exists(location):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(location)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text as a new file, which appears whole or not at all."""
    filesystem, location = _get_fs_and_path(spark, path)
    draft = location.suffix(f".{uuid.uuid4().hex}")
    with closing(filesystem.create(draft)) as stream:
        stream.write(text.encode())
    if not filesystem.rename(draft, location):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a short file, or None if there is none."""
    filesystem, location = _get_fs_and_path(spark, path)
    if not filesystem.exists(location):
        return None
    with closing(filesystem.open(location)) as stream:
        return stream.readAllBytes().decode()


def create_folder_with_cleanup(
    spark: SparkSession, new_folder: str
) -> Callable[[], None] | None:
    """Make a folder and return the function that removes it again; None if it was already there."""
    filesystem, location = _get_fs_and_path(spark, new_folder)
    if filesystem.exists(location):
        return None
    filesystem.mkdirs(location)
    return lambda: filesystem.delete(location, True)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Store ``table`` as Parquet in place of an earlier one, and return it as read from there."""
    writer = table.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if compact:
        writer = writer.options(**COMPACT_WRITE_OPTIONS)
    writer.option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by) or None
    )
    stored = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored.select(*table.columns) if partition_by else stored


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None if it is absent or its write never finished."""
    return spark.read.parquet(path) if is_complete(spark, path) else None


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def _new_scratch_folder(spark: SparkSession, scope: str | None, label: str) -> str:
    path = join_path(
        scope or _get_scratch_root(spark), f"tillcast-{label}-{uuid.uuid4().hex}"
    )
    filesystem, location = _get_fs_and_path(spark, path)
    filesystem.mkdirs(location)
    if scope is None:
        filesystem.deleteOnExit(location)
    return path


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else the application. Only a session that runs on a
    single machine may leave the setting out; Hadoop's own working folder is then used.
    """
    return _new_scratch_folder(
        spark, spark.sparkContext.getLocalProperty(SCOPE_PROPERTY), label
    )


def materialize(
    table: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Compute ``table`` once into shared scratch space, for a result that is read several times.

    The copy outlives any executor, later readers prune its columns and rows, and Spark chooses between
    broadcasting and shuffling it by its size on disk instead of an estimate.
    """
    return write_table(
        table,
        join_path(scratch_path(table.sparkSession, label), "rows"),
        partition_by,
        compact,
    )


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Release the scratch folders that are made within the block when it ends.

    Yields a form of ``materialize`` for the block's result, which belongs to the enclosing scope and so survives.
    """
    context = spark.sparkContext
    outside = context.getLocalProperty(SCOPE_PROPERTY)
    own_folder = _new_scratch_folder(spark, outside, "scope")
    context.setLocalProperty(SCOPE_PROPERTY, own_folder)
    try:
        yield lambda table, label: write_table(
            table, join_path(_new_scratch_folder(spark, outside, label), "rows")
        )
    finally:
        context.setLocalProperty(SCOPE_PROPERTY, outside)
        filesystem, location = _get_fs_and_path(spark, own_folder)
        filesystem.delete(location, True)
        filesystem.cancelDeleteOnExit(location)


def releasing_scratch(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a query store its result and release the larger scratch tables behind it before it returns."""

    @wraps(query)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        with scratch_scope(spark) as keep:
            return keep(query(spark, *arguments, **options), query.__name__)

    return run


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Keep ``table`` on the executors within the block. Its lineage stays, so lost partitions are rebuilt."""
    try:
        yield table.persist(level)
    finally:
        table.unpersist()


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A DataFrame of a few values held in Python, such as model weights, that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

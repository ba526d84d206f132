"""Helpers for tables, small JSON documents and scratch space on the cluster's shared file system."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.rows import collect_aggregates

_job_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "job_scratch"
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including the file system's scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(_glob_status(spark, pattern))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and folders that match a glob pattern."""
    return [status.getPath().getName() for status in _glob_status(spark, pattern)]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under ``paths``, without opening them."""
    existing_paths = [path for path in paths if count_files(spark, path)]
    if not existing_paths:
        return "absent"
    listing = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    n_files, digest = collect_aggregates(
        listing,
        F.count("*"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
    )
    return f"{n_files}:{digest}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: dict, replace: bool = True
) -> None:
    """Write a small JSON document atomically by renaming a hidden temp file, so readers never see a partial write.

    If ``replace`` is false, the rename fails when the document already exists.
    """
    folder, _, name = path.rpartition("/")
    fs, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    write_bytes(spark, temp_path.toString(), json.dumps(document).encode() + b"\n")
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop.Path(path), options
    )


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a document written by ``write_json``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    Also set it on the SparkContext if that has none, since iterative algorithms need it to truncate their lineage.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/shelfcast-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def check_safe_to_overwrite(
    rows: DataFrame, path: str, suffix: str = "parquet"
) -> None:
    """Raise if ``path`` contains an input of ``rows``, or anything but part files of the same format, at any depth."""
    spark = rows.sparkSession
    target = qualify_path(spark, path).partition(":")[2].strip("/")
    if any(
        unquote(uri).partition(":")[2].lstrip("/").startswith(f"{target}/")
        for uri in rows.inputFiles()
    ):
        raise FileExistsError(
            f"{path} holds an input of the job and will not be replaced"
        )
    pattern = path
    while statuses := _glob_status(spark, pattern):
        n_table_entries = count_files(
            spark, f"{pattern}/{{part-*.{suffix},_SUCCESS,_temporary,.*.crc,*=*}}"
        )
        if (
            any(status.isFile() for status in statuses)
            or count_files(spark, f"{pattern}/*") > n_table_entries
        ):
            raise FileExistsError(
                f"{path} holds something other than a table and will not be replaced"
            )
        pattern += "/*=*"


def _write_table(rows: DataFrame, path: str, partition_by: str | None) -> DataFrame:
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the Parquet table at ``path`` with ``rows``, and return the written table."""
    check_safe_to_overwrite(rows, path)
    return _write_table(rows, path, partition_by)


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table to avoid recomputation or give the planner accurate size statistics.

    Unlike a cache, a scratch table survives executor loss and needs no unpersisting. Each reader can prune columns.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    _job_scratch_folders.get([]).append((rows.sparkSession, folder))
    return _write_table(rows, f"{folder}/table", partition_by)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the tables materialized inside the block. Intended for jobs that write out their results."""
    scratch_folders: list[tuple[SparkSession, str]] = []
    token = _job_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _job_scratch_folders.reset(token)
        for spark, folder in scratch_folders:
            remove_owned_folder(spark, folder)


class RollingCache(AbstractContextManager):
    """Caches the ``rows`` of an iterative algorithm on the executors, keeping only the latest RDD.

    The first RDD and every ``checkpoint_every``-th one after it are also checkpointed, to recover lost partitions.
    """

    def __init__(
        self, spark: SparkSession, rows: RDD, checkpoint_every: int = 10
    ) -> None:
        get_checkpoint_folder(spark)
        self.spark = spark
        self._checkpoint_every = checkpoint_every
        self._n_replaced = 0
        self.rows = self._checkpointed = self._kept(rows, checkpoint=True)
        rows.count()

    def replace(self, rows: RDD) -> None:
        """Eagerly replace the cached RDD with ``rows``, which may be derived from it."""
        with self.replacing(rows):
            rows.count()

    @contextmanager
    def replacing(self, rows: RDD) -> Iterator[None]:
        """Like ``replace``, but without an extra action: the block's first full pass over ``rows`` materializes it."""
        self._n_replaced += 1
        should_checkpoint = self._n_replaced % self._checkpoint_every == 0
        previous_rows, self.rows = self.rows, self._kept(rows, should_checkpoint)
        try:
            yield
        finally:
            previous_rows.unpersist()
            if should_checkpoint and rows.isCheckpointed():
                self._discard_checkpoint()
                self._checkpointed = rows

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()
        self._discard_checkpoint()

    @staticmethod
    def _kept(rows: RDD, checkpoint: bool) -> RDD:
        # The rows are already pickled. A serialized level would also compress them, adding decompression to every read.
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if checkpoint:
            rows.checkpoint()
        return rows

    def _discard_checkpoint(self) -> None:
        remove_owned_folder(self.spark, self._checkpointed.getCheckpointFile())

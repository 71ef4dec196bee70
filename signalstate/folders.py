"""Folder utilities for Hadoop-compatible file systems, and shared storage for job output.

Writers write to a hidden staging folder and then rename it, so readers never see a partial
write. Like Spark's streaming checkpoints, this requires a file system with atomic renames.

Only folders written by the current process can be deleted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import count
from tempfile import TemporaryDirectory
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to the shared folder and returns the written table.
Store = Callable[[DataFrame], DataFrame]

# Row groups a quarter of the default size improve data skipping and split scans more evenly.
_PARQUET_OPTIONS = {"parquet.block.size": 32 * 2**20}
# Within a row group of a sorted table, a key filter reads only the pages that may contain the key.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}

_WRITTEN_PATHS: set[str] = set()
_TEMP_TABLES: ContextVar[list[Folder]] = ContextVar("temporary tables")


@dataclass(frozen=True)
class Folder:
    """A file system path bound to a Spark session. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        if not self.exists():
            raise FileNotFoundError(f"There is nothing at {self.path}")
        return self._file_system.getContentSummary(self._location).getLength()

    def age_seconds(self) -> float:
        """Return the number of seconds since the folder was last modified."""
        modified_at_ms = self._file_system.getFileStatus(
            self._location
        ).getModificationTime()
        return max(time.time() - modified_at_ms / 1_000, 0)

    def discard(self) -> None:
        """Delete the folder if this process wrote it; otherwise do nothing."""
        if self.path in _WRITTEN_PATHS:
            self._file_system.delete(self._location, True)
            _WRITTEN_PATHS.discard(self.path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # One Py4J call per path would take seconds for a long-lived table, so fetch a single string
        # like {parent/a,parent/b}. Fall back if the file system formats the parent differently.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        parent = self.uri().rstrip("/")
        names = f",{listing}".split(f",{parent}/")[1:]
        if len(names) != len(paths):
            names = [path.getName() for path in paths]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> Folder:
        """Return a unique staging path under this folder that is hidden from readers."""
        return self / f"_draft-{uuid4().hex}"

    def rename(self, target: Folder) -> None:
        """Move the folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise FileExistsError(f"Could not publish {self.path} as {target.path}")
        # If the target was created concurrently, Hadoop moves the folder *into* it.
        if not target.is_file() and (target / self._location.getName()).exists():
            raise FileExistsError(f"Another writer published {target.path} first")

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Atomically write ``df`` to the Parquet folder ``name``."""
        staging = self.draft()
        writer = df.write.options(**_PARQUET_OPTIONS, **_SMALL_PAGE_OPTIONS)
        writer.partitionBy(*partition_by).parquet(staging.path)
        staging.rename(self / name)
        _WRITTEN_PATHS.add((self / name).path)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write the small text file ``name``."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write the small binary file ``name``."""
        staging = self.draft()
        with closing(self._file_system.create(staging._location)) as stream:
            stream.write(content)
        staging.rename(self / name)

    def read_text(self) -> str:
        """Read the small file at this path as a string."""
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to this path as a new Parquet table and read it back."""
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            self.path
        )
        return self.spark.read.schema(df.schema).parquet(self.path)

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder below the one that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder that lasts
    as long as the process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _local_root().name
    folder = Folder(spark, root) / f"{prefix}-{uuid4().hex}"
    _WRITTEN_PATHS.add(folder.path)
    logger.info("Writing to %s", folder.path)
    return folder


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared folder, where it survives executor loss."""
    folder = work_folder(df.sparkSession, prefix)
    _TEMP_TABLES.get([]).append(folder)
    return folder.store(df)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block.

    Results may depend on those tables, so save or collect them inside the block.
    """
    token = _TEMP_TABLES.set([])
    try:
        yield
    finally:
        for folder in _TEMP_TABLES.get():
            folder.discard()
        _TEMP_TABLES.reset(token)


@contextmanager
def scratch(spark: SparkSession, prefix: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` for tables scoped to the ``with`` block.

    The tables are written to a dedicated folder that is deleted on exit.
    """
    folder = work_folder(spark, prefix)
    counter = count()
    try:
        yield lambda df: (folder / f"table-{next(counter)}").store(df)
    finally:
        folder.discard()


@cache
def _local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="signalstate-", ignore_cleanup_errors=True)

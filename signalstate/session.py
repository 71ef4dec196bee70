"""Spark session setup tuned for these jobs. Results do not depend on any of the settings."""

from collections.abc import Mapping
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from signalstate.folders import work_folder

SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries rerun the same plans, so cache all of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Without its native library, Hadoop spawns a process for every local file that it creates or
# renames. These settings avoid the checksum files and symlink checks that multiply that cost.
LOCAL_DISK_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Create or reuse a session. The master and resources are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return (
        SparkSession.builder.appName("signalstate").config(map=settings).getOrCreate()
    )


def local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a local-mode session for development and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session({**LOCAL_DISK_SETTINGS, **local_settings, **(overrides or {})})


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a ZIP so executors can import it without installing it.

    Runs once per application, and is skipped if the package was loaded from an archive.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    folder = work_folder(spark, "library")
    archive_name = f"{package_dir.name}-library.zip"
    folder.publish_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).uri())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)

"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are stored there, never on executor-local disk, so they survive executor loss.
"""

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from candlewick.files import OwnedFolder
from candlewick.session import setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_ZSTD_LEVEL_KEY = "parquet.compression.codec.zstd.level"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="candlewick-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet and clean up the upstream shuffle files.

    The data is written under ``folder``. By default it is kept until the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or create_work_folder(spark, 'table')}/{uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.option(_ZSTD_LEVEL_KEY, 1).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a folder kept until application exit, for tables that back a returned DataFrame."""
    folder = _create_owned_folder(spark, label)
    folder.remove_on_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder and remove it when the block exits. Cleanup failures are only logged."""
    folder = _create_owned_folder(spark, label)
    try:
        yield folder.path
    finally:
        try:
            folder.remove()
        except (Py4JError, PySparkException):
            _log.warning("Could not remove %s", folder.path, exc_info=True)


def _create_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    return OwnedFolder(spark, f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}")

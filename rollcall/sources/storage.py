"""Where jobs keep the tables they write.

Jobs that write tables (mark loads, refreshes, exports, bundles, streaming
sinks and their progress) put them under the cluster's shared checkpoint
folder, `spark.checkpoint.dir`, so that every executor and a restarted driver
see the same files. The folder is read from the session, never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "rollcall"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (`spark.checkpoint.dir`)."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's tables: re-running the job replaces them."""
    return os.path.join(shared_root(spark), APP_FOLDER, job)


def kept(rows: DataFrame, job: str) -> DataFrame:
    """Write rows to a new folder of the job and read them back from there.

    For large tables that are read more than once: columns compressed take a small part of the
    disk that a checkpoint takes, which holds whole rows as they are.
    """
    path = os.path.join(job_dir(rows.sparkSession, job), uuid.uuid4().hex)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders under `path` that begin with `prefix` and were written to the end, in name order."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(folder, f"{prefix}*/_SUCCESS")) or []
    return sorted(status.getPath().getParent().getName() for status in found)


def join_parts(spark: SparkSession, folder: str, file: str) -> None:
    """Make one file of the part files that this run wrote to `folder`, in name order.

    A file system that can join files by their metadata does so; elsewhere the parts are
    copied one after the other through a small buffer. The new file then takes the place of
    an earlier one in a single step, and the folder of parts is removed.
    """
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, target, partial = hadoop.Path(folder), hadoop.Path(file), hadoop.Path(folder, "joined")
    files = source.getFileSystem(conf)
    parts = sorted((status.getPath() for status in files.globStatus(hadoop.Path(source, "part-*")) if status.getLen()), key=lambda part: (len(part.getName()), part.getName()))
    array = lambda kind, items: _java_array(spark, kind, items)
    try:
        files.concat(parts[0], array(hadoop.Path, parts[1:]))
        files.rename(parts[0], partial)
    except UnsupportedOperationException:
        out = files.create(partial, True)
        for part in parts:
            data = files.open(part)
            spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, out, conf, False)
            data.close()
        out.close()
    replace = spark._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename").getEnumConstants()[1]
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    context.rename(files.makeQualified(partial), files.makeQualified(target), array(hadoop.Options.Rename, [replace]))
    files.delete(source, True)


def _java_array(spark: SparkSession, kind: object, items: list) -> object:
    found = spark.sparkContext._gateway.new_array(kind, len(items))
    for place, item in enumerate(items):
        found[place] = item
    return found

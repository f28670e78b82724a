"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

#: All feed times are naive UTC text, so the session must read and print them in UTC.
SESSION_TIME_ZONE = "UTC"

#: Folders written by ``staged`` in this process.
_STAGED: list[str] = []


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system that every executor can reach).  Only a local session without the
    setting falls back to one stable folder per user, so that stored results
    (such as trained models) are found again by later local runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder that all executors reach"
            )
        root = os.path.join(tempfile.gettempdir(), f"flowcast-{os.getuid()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one run of ``name``; its first writer creates it."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any storage that Spark can reach; storage errors are raised."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()).exists(location)


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as ``/root/*/site=*``, in any storage that Spark can reach."""
    every = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = every.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(every)
    return [f.getPath().toString() for f in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that this process has written, with all that it holds."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its storage scheme, as Spark's file sources report it; no slash at the end."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(location).toString()


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Reads a partitioned table whose partition columns keep their text, such as a site named ``007``."""
    found = spark.read.parquet(path)
    schema = StructType([StructField(f.name, StringType()) if f.name in ("split", "site") else f for f in found.schema])
    return spark.read.schema(schema).parquet(path)


def join_files(spark: SparkSession, parts: str, target: str, header: str = "") -> None:
    """Joins the part files that a job of this run wrote to ``parts`` into one file, and removes them.

    Bytes are copied through a small buffer.  The file appears under its name when it's complete, replacing an older one.
    """
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop, sc._jsc.hadoopConfiguration()
    folder, whole, unfinished = (hadoop.fs.Path(p) for p in (parts, target, f"{parts}.joined"))
    storage = folder.getFileSystem(conf)
    files = [f.getPath() for f in storage.listStatus(folder) if f.getPath().getName().startswith("part-")]
    output = storage.create(unfinished)
    try:
        output.write(header.encode())
        for file in sorted(files, key=lambda f: int(f.getName().split("-")[1])):
            part = storage.open(file)
            try:
                hadoop.io.IOUtils.copyBytes(part, output, conf, False)
            finally:
                part.close()
    finally:
        output.close()
    options = sc._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(storage.getUri(), conf).rename(unfinished, whole, options)
    storage.delete(folder, True)


def staged(df: DataFrame, name: str, partitions: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` once to the shared work folder and reads it back.

    Later uses read the stored rows instead of computing them again, also after
    executors were lost.  The folder stays until ``drop_staged`` removes it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.partitionBy(*partitions).parquet(path)
    _STAGED.append(path)
    return spark.read.schema(df.schema).parquet(path).select(*(f"`{c}`" for c in df.columns))


def drop_staged(spark: SparkSession) -> None:
    """Removes the folders that ``staged`` wrote in this process, once no result needs them any more."""
    while _STAGED:
        remove_folder(spark, _STAGED.pop())

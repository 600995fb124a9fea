"""Where jobs keep the tables they publish, and small helpers around paths.

Published tables (clean bars, quarantine, results, registries, streaming state)
live under the shared folder the cluster names in ``spark.checkpoint.dir``.
The library reads that setting from the session and never falls back to a
machine-local folder: on a cluster the folder must be visible to every
executor, so an unset value is an error the caller has to fix.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for published tables and checkpoints."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        # setCheckpointDir appends a random child folder; use its parent
        root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def stream_location(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and file pattern to stream the table ``folder/table.parquet`` from, be it a file or a folder of them."""
    path = f"{folder}/{table}.parquet"
    fs, jpath = _jvm_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path, "*.parquet"
    return folder, f"{table}.parquet"


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move ``src`` to ``dst``; False if ``dst`` already exists."""
    fs, jsrc = _jvm_fs(spark, src)
    _, jdst = _jvm_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(jdst):
        return False
    return bool(fs.rename(jsrc, jdst))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, jpath = _jvm_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def _file_stats(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file at or under ``path``.

    Goes through the Hadoop file system of the path's scheme, so local folders,
    HDFS and object stores are fingerprinted alike; a missing path gives [].
    """
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def source_tag(*paths: str) -> str:
    """Short stable tag of input files: path, size and modification time.

    Tables derived from a source are stored under this tag, so a changed
    delivery gets a fresh table and an unchanged one reuses the published one.
    """
    spark = SparkSession.getActiveSession()
    h = hashlib.sha1()
    for p in paths:
        if spark is not None:
            fs, jpath = _jvm_fs(spark, p)
            h.update(fs.makeQualified(jpath).toString().encode())
            for name, length, mtime in _file_stats(spark, p):
                h.update(f"{name}:{length}:{mtime}".encode())
        else:
            h.update(os.path.abspath(p).encode())
            try:
                st = os.stat(p)
                h.update(f"{st.st_size}:{st.st_mtime_ns}".encode())
            except OSError:
                pass
    return h.hexdigest()[:16]


def table_dir(spark: SparkSession, name: str, tag: str) -> str:
    return f"{shared_root(spark)}/tidemark/{name}/{tag}"


def staging_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/tidemark/_staging/{name}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root that is removed when the application ends."""
    path = staging_dir(spark, name)
    fs, jpath = _jvm_fs(spark, path)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)
    return path


def publish_once(spark: SparkSession, df: DataFrame, name: str, tag: str,
                 partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table ``name``/``tag`` unless it is already published.

    The write goes to a private staging folder that is then renamed into place,
    so readers never see a half-written table and concurrent writers of the
    same table do not clash (the loser drops its own staging copy).
    """
    final = table_dir(spark, name, tag)
    if path_exists(spark, final + "/_SUCCESS"):
        return final
    stage = staging_dir(spark, name)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(stage)
    if not rename_path(spark, stage, final):
        delete_own_path(spark, stage)
    return final


_CODE_TAG: str | None = None


def code_tag() -> str:
    """Hash of this package's source; tables published by other code are not reused."""
    global _CODE_TAG
    if _CODE_TAG is None:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for dirpath, dirnames, filenames in os.walk(pkg):
            dirnames.sort()
            for fn in sorted(filenames):
                if fn.endswith(".py"):
                    with open(os.path.join(dirpath, fn), "rb") as fh:
                        h.update(fn.encode())
                        h.update(fh.read())
        _CODE_TAG = h.hexdigest()[:10]
    return _CODE_TAG


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows a
    single time (a checkpoint of an unpersisted frame computes them twice),
    and keeps them as compressed, column-pruned parquet for every later reader.
    The folder is removed when the application ends.
    """
    path = staging_dir(spark, name)
    df.write.mode("error").parquet(path)
    fs, jpath = _jvm_fs(spark, path)
    fs.deleteOnExit(jpath)
    return spark.read.schema(df.schema).parquet(path)

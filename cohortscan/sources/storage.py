"""Small file-system helpers over Hadoop's FileSystem API.

Jobs that must leave durable state (result files, progress records, running
tables) write it under the shared folder the cluster names in
``spark.checkpoint.dir``; these helpers find that folder and do the few
metadata operations (exists, list, marker files, rename) that DataFrame
writers do not cover.  Paths may be local, ``hdfs://``, ``s3a://`` and so on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Durable job state must live on storage that every executor and a restarted
    driver can reach, so on a cluster the setting is required.  A session in
    local mode without one (a laptop, a test run) gets a fresh scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, object store) "
                "before running jobs that keep durable state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/cohortscan/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a hidden temporary, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise IOError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise IOError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file-name filter)`` for streaming the table stored at ``path``.

    File stream sources watch folders; a table stored as one file is watched
    through its folder with a filter on its name.
    """
    if is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return parent, name
    return path, None


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """The Parquet table at ``path`` as a stream of arriving files.

    A micro-batch takes up to ``max_bytes_per_trigger`` of files, one at least,
    so a backlog is worked off in portions of bounded size; with
    ``max_files_per_trigger`` it takes that many files instead.
    """
    folder, name = stream_source(spark, path)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(folder)

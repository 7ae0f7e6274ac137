"""File-level operations through the Hadoop FileSystem of the session.

These work on any Hadoop URI (HDFS, object stores, local files) and only
touch file metadata or copy whole files; table data always moves through
Spark readers and writers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession


#: The most tasks that share the copying of many files.
COPY_TASKS = 256


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(FileEntry(sp.toString(), sp.getName(), int(st.getLen()), bool(st.isDirectory())))
    return out


def data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Files under ``path`` that hold data (no ``_`` or ``.`` markers)."""
    return [e for e in list_dir(spark, path)
            if not e.is_dir and not e.name.startswith("_") and not e.name.startswith(".")]


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    """Copy one file byte for byte, replacing ``dst``."""
    jvm = spark.sparkContext._jvm
    sfs, sp = _fs(spark, src)
    dfs, dp = _fs(spark, dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ok = jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, sp, dfs, dp, False, True, conf)
    if not ok:
        raise OSError(f"copy failed: {src} -> {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this run wrote itself (never a caller's input)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def copy_files(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Copy files byte for byte from the first path to the second, dealt evenly over tasks.

    Up to ``COPY_TASKS`` files have a task each. Every copy is read back; one
    that differs from its source is an error. A task that is repeated writes
    its copies anew.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*(c.to_pylist() for c in batch.columns)):
                if _stream(source, target) != _stream(target):
                    raise OSError(f"copy of {source} differs from its source")
            yield batch

    if pairs:
        schema = "source string, target string"
        # From one partition, rows are dealt out in turn.
        dealt = spark.createDataFrame(pairs, schema).coalesce(1).repartition(min(len(pairs), COPY_TASKS))
        dealt.mapInArrow(run, schema).count()


def _stream(source: str, target: str | None = None) -> str:
    """The checksum of a file, read in pieces that are written to ``target`` on the way."""
    digest = hashlib.sha256()
    with ExitStack() as opened:
        files, path = _arrow_fs(source)
        data, out = opened.enter_context(files.open_input_stream(path)), None
        if target:
            files, path = _arrow_fs(target)
            files.create_dir(path.rsplit("/", 1)[0], recursive=True)
            out = opened.enter_context(files.open_output_stream(path))
        while piece := data.read(8 * 2**20):
            digest.update(piece)
            if out:
                out.write(piece)
    return digest.hexdigest()


def _arrow_fs(path: str) -> tuple[pafs.FileSystem, str]:
    path = re.sub("^file:/+", "/", path)
    # Arrow unquotes the path of a URI, but takes a local path as it is.
    return pafs.FileSystem.from_uri(path if path.startswith("/") else quote(path, safe="/:@"))

"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for any path scheme Spark can write to (local, HDFS, object stores)
and touch only metadata or a file's first line; data always moves through Spark.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified: int


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as catalogs store table locations."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def _visible(name: str) -> bool:
    return not (name.startswith("_") or name.startswith("."))


def list_data_files(spark: SparkSession, path: str, suffix: str | None = None) -> list[FileInfo]:
    """Data files under a file or folder, recursively, skipping hidden and marker files."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    status = fs.getFileStatus(jpath)
    if not status.isDirectory():
        return [FileInfo(str(status.getPath().toString()), int(status.getLen()), int(status.getModificationTime()))]
    out = []
    it = fs.listFiles(jpath, True)
    base_depth = len(str(status.getPath().toString()).rstrip("/").split("/"))
    while it.hasNext():
        st = it.next()
        p = str(st.getPath().toString())
        rel = p.split("/")[base_depth:]
        if all(_visible(part) for part in rel) and (suffix is None or p.endswith(suffix)):
            out.append(FileInfo(p, int(st.getLen()), int(st.getModificationTime())))
    return sorted(out, key=lambda f: f.path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder directly holds a data file, without listing all of them."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, False)
    while files.hasNext():
        if _visible(str(files.next().getPath().getName())):
            return True
    return False


@dataclass(frozen=True)
class StagedFiles:
    """Files written aside: for each number, their paths and names that are unique in any folder."""

    files: dict[int, list[tuple[str, str]]]
    file_system: object
    path_type: object

    def move(self, path: str, folder: str, name: str) -> None:
        target = self.path_type(folder)
        self.file_system.mkdirs(target)
        if not self.file_system.rename(self.path_type(path), self.path_type(target, name)):
            raise OSError(f"could not move {path} to {folder}/{name}")


@contextmanager
def staged_files(rows: DataFrame, root: str, number: str, columns: list[str]) -> Iterator[StagedFiles]:
    """Write ``rows`` to a hidden folder under ``root``, with separate Snappy Parquet files for each value of ``number``.

    ``columns`` partition the files further.  What the caller has not moved away by the end is deleted.
    """
    spark = rows.sparkSession
    name = f"_staged-{uuid.uuid4().hex[:12]}"
    staging = f"{root.rstrip('/')}/{name}"
    try:
        rows.write.partitionBy(number, *columns).option("compression", "snappy").parquet(staging)
        files: dict[int, list[tuple[str, str]]] = defaultdict(list)
        for path in spark.read.schema(rows.schema).parquet(staging).inputFiles():
            inner = path.rsplit(f"/{name}/", 1)[1]
            value = int(inner.split("/")[0].split("=", 1)[1])
            files[value].append((f"{staging}/{inner}", inner.rsplit("/", 1)[-1].replace("part-", f"part-{value:05d}-", 1)))
        yield StagedFiles(files, _fs(spark, staging)[0], _jvm(spark).org.apache.hadoop.fs.Path)
    finally:
        remove_folder(spark, staging)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 text file, without its line end or byte-order mark."""
    fs, jpath = _fs(spark, path)
    jvm = _jvm(spark)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    line = "" if line is None else str(line)
    return line.lstrip("\ufeff").rstrip("\r")


def first_lines(spark: SparkSession, paths: list[str], at_once: int = 32) -> list[str]:
    """The first line of each file, reading many files at once, since each mostly waits for the storage."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(lambda path: first_line(spark, path), paths))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller has made."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")

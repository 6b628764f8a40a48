"""File-system operations on dataset folders, through Hadoop's FileSystem API.

Only metadata operations live here (list, rename, make folders); data is
always read and written by Spark tasks.  Nothing here deletes a path that it
did not create in the same call chain.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Concurrent metadata calls when publishing many folders at once.
RENAME_THREADS = 16


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.root = self._Path(path)
        self.fs = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)


def exists(spark: SparkSession, path: str) -> bool:
    f = _FS(spark, path)
    return bool(f.fs.exists(f.root))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    f = _FS(spark, path)
    stream = f.fs.open(f.root)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file in one step; False, changing nothing, when ``path`` exists."""
    jvm = spark.sparkContext._jvm
    f = _FS(spark, path)
    own = f.path(f"{f.root.getParent()}/.{uuid.uuid4().hex}")
    stream = f.fs.create(own)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(f.fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(own, context.makeQualified(f.root), options)  # never replaces a file
        return True
    except Py4JJavaError as error:
        f.fs.delete(own, False)
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise


def is_dir(spark: SparkSession, path: str) -> bool:
    f = _FS(spark, path)
    return bool(f.fs.exists(f.root)) and bool(f.fs.getFileStatus(f.root).isDirectory())


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    f = _FS(spark, folder)
    if not f.fs.exists(f.root):
        return []
    return sorted(st.getPath().toString() for st in f.fs.listStatus(f.root) if st.isDirectory())


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; False (and nothing changed) when ``dst`` exists."""
    return _move(_FS(spark, src), src, dst)


def _move(f: _FS, src: str, dst: str) -> bool:
    target = f.path(dst)
    if f.fs.exists(target):
        return False
    f.fs.mkdirs(target.getParent())
    source = f.path(src)
    try:
        if f.fs.rename(source, target):
            return True
    except Py4JJavaError:
        if f.fs.exists(source):
            raise
    if f.fs.exists(target) and not f.fs.exists(source):  # another job moved it first
        return False
    raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the caller created itself in this run."""
    f = _FS(spark, path)
    if f.fs.exists(f.root):
        f.fs.delete(f.root, True)


def paths_below(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Files and folders exactly ``depth`` levels below ``folder``, found with one glob."""
    f = _FS(spark, folder)
    if not f.fs.exists(f.root):
        return []
    jvm = spark.sparkContext._jvm
    found = f.fs.globStatus(f.path(folder.rstrip("/") + "/*" * depth))
    if not found:
        return []
    # One text for all paths, as asking the JVM for each of them is slow.
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
    return sorted(jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString("\n").split("\n"))


def move_many(spark: SparkSession, pairs: list[tuple[str, str]]) -> int:
    """Rename many ``(src, dst)`` pairs concurrently; return how many moved.

    Each pair behaves as :func:`move`: an existing destination is left alone.
    """
    if not pairs:
        return 0
    f = _FS(spark, pairs[0][0])
    with ThreadPoolExecutor(max_workers=RENAME_THREADS) as pool:
        return sum(pool.map(lambda p: _move(f, p[0], p[1]), pairs))

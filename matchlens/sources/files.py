"""File-system steps that Spark's writers do not cover: naming one output file per key.

Only metadata calls run on the driver (listing and renaming); data never passes
through it.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def name_partition_files(spark: SparkSession, staged: str, out: str, column: str, suffix: str) -> int:
    """Move the single part file of each ``<column>=<value>`` folder of ``staged`` to ``<out>/<value><suffix>``.

    Returns the number of files named. ``staged`` is a folder this library wrote.
    """
    fs, root = _fs(spark, staged)
    jvm = spark.sparkContext._jvm
    target_root = jvm.org.apache.hadoop.fs.Path(out)
    fs.mkdirs(target_root)
    named = 0
    prefix = column + "="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        value = unquote(name[len(prefix):])
        parts = [s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {value}, found {len(parts)}")
        if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target_root, value + suffix)):
            raise RuntimeError(f"could not name the file of {value} in {out}; is there one already?")
        named += 1
    return named


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose write finished (they hold a ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(status.getPath().toString())
    return sorted(out)

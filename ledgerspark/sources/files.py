"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert Hadoop file statuses to paths in bulk, avoiding a Py4J call per file."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return joined.split("\0") if joined else []


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rsplit("/", 1)[-1]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    ]


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _resolve_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    statuses = fs.globStatus(hadoop_path)
    depth = pattern.count("/") + 1
    matches = _statuses_to_paths(spark, statuses) if statuses else []
    return ["/".join(path.split("/")[-depth:]) for path in matches]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_new_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a small file to a temporary path, then rename it. Fail if the target already exists."""
    temp_path = f"{folder}/_{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, f"{folder}/{name}")


def _copy_bytes(spark: SparkSession, source: str, stream) -> None:
    fs, source_path = _resolve_path(spark, source)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        fs.open(source_path), stream, hadoop_conf
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stage a copy next to ``target``, then rename it, so a failure leaves an existing file intact."""
    fs, target_path = _resolve_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(f"{target} is a directory")
    hadoop = spark._jvm.org.apache.hadoop.fs
    with own_folder(
        spark, fs.makeQualified(target_path).getParent().toString()
    ) as staging_dir:
        _, temp_path = _resolve_path(spark, f"{staging_dir}/copy")
        if fs.getScheme() == "file":
            # Skip Hadoop's local checksum file, which would make the copy unreadable once edited.
            fs = fs.getRawFileSystem()
            _copy_bytes(spark, source, fs.create(temp_path, False))
            if not fs.rename(temp_path, target_path):
                raise OSError(f"could not replace {target}")
        else:
            _copy_bytes(spark, source, fs.create(temp_path, False))
            rename_options = spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(temp_path, target_path, rename_options)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory in ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent.rstrip('/')}/ledgerspark-{uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)

"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory, then publishes a small version file that maps each part
(partition or bucket) to the write containing it. Readers see the old snapshot until that file
appears under its final name, and the new one afterwards. Stored files are never changed or deleted.
"""

import json
from collections.abc import Callable, Iterable
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import TableSpec
from ledgerspark.sources import files
from ledgerspark.sources.scratch import checkpoint_measured, observe_metrics

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Number of buckets for a new table. Defaults to the number of cores or 8, whichever is larger.
BUCKETS_CONFIG_KEY = "spark.ledgerspark.buckets"
_MIN_BUCKETS = 8

# Constant partition column added to unpartitioned tables.
_UNPARTITIONED_PART = "part"
_WRITE, _BUCKET = "write", "bucket"
_VERSIONS_DIR = "_versions"

_commit_lock = Lock()


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    columns = [
        f"cast(null as {data_type}) as {name}"
        for name, data_type in spec.columns.items()
    ]
    return spark.sql("select 1 limit 0").selectExpr(*columns)


def read_flat(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from a directory that contains one ``<name>.parquet`` per table."""
    return spark.read.schema(spec.ddl).parquet(f"{folder}/{spec.name}.parquet")


class StoredTable:
    """A table stored in ``<column>=<value>`` directories under ``<root>/<layer>/<name>``.

    If ``spec`` declares no columns, the schema is inferred from the files.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.layer}/{spec.name}"

    def _read_folders(self, directories: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{directory}" for directory in sorted(directories)]
        if not paths:
            return empty_table(self.spark, self.spec)
        reader = self.spark.read.option("basePath", self.path)
        if not self.spec.columns:
            return reader.parquet(*paths).drop(_WRITE)
        return (
            reader.schema(self.spec.ddl).parquet(*paths).selectExpr(*self.spec.columns)
        )


class _Version(NamedTuple):
    """A snapshot. ``parts`` maps each partition or bucket to its write directory, None if empty."""

    number: int
    buckets: int
    parts: dict[str, str | None]

    def folders(self, predicate: Callable[[str], bool]) -> list[str]:
        return [
            f"{write}/{part}"
            for part, write in self.parts.items()
            if write and predicate(part)
        ]


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010}.json"


def _parse_partition_value(part: str) -> str:
    return part.split("/")[0].split("=", 1)[1]


class Table(StoredTable):
    """A table that supports full overwrites, partition overwrites and merges by key.

    Different partitions can be written concurrently. If two writers replace the same rows, the
    second to commit fails and leaves the table unchanged.
    """

    def partitions(self) -> set[str]:
        """Return the partition values written so far as strings, including empty partitions."""
        return set(map(_parse_partition_value, self._current().parts))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect it."""
        requested = None if partitions is None else set(map(str, partitions))
        return self._read_folders(
            self._current().folders(
                lambda part: requested is None
                or _parse_partition_value(part) in requested
            )
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table with ``rows`` and return the row count."""
        empty_version = self._blank(self._latest_number())
        new_parts, row_count = self._write(empty_version, rows)
        with _commit_lock:
            self._publish(empty_version, new_parts)
        return row_count

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object] = ()
    ) -> int:
        """Overwrite the partitions present in ``rows`` and return the row count.

        Any of the listed ``partitions`` that receives no rows is truncated, so rerunning a date
        whose facts were all deleted leaves no stale rows.
        """
        return self._commit(self._current(), rows, emptied=set(map(str, partitions)))

    def write_partition(self, rows: DataFrame, partition: object) -> int:
        """Overwrite a single partition with ``rows``, without a shuffle."""
        rows = rows.withColumn(self.spec.partition, F.lit(partition))
        return self._commit(
            self._current(), rows, emptied={str(partition)}, shuffle=False
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame, int], DataFrame],
    ) -> None:
        """Merge ``changes`` into the table, rewriting only the affected buckets.

        ``merge_fn`` receives the existing rows of those buckets, the changes and the change count,
        and returns the buckets' complete new contents.
        """
        version = self._current()
        path_exprs = [
            f"concat('{name}=', nvl(string({expr}), '{NULL_PARTITION}'))"
            for name, expr in self._placement(version).items()
        ]
        affected_parts = F.expr(f"collect_set(concat_ws('/', {', '.join(path_exprs)}))")
        changes, metrics = checkpoint_measured(changes, parts=affected_parts)
        if metrics["rows"]:
            existing_df = self._read_folders(
                version.folders(set(metrics["parts"]).__contains__)
            )
            self._commit(version, merge_fn(existing_df, changes, metrics["rows"]))

    def superseded(self) -> list[str]:
        """List unreferenced directories, including those of failed or in-progress writes."""
        active_dirs = set(self._current().folders(lambda _: True))
        depth = 2 if self.spec.bucket_by else 1
        all_dirs = files.glob_relative_paths(
            self.spark, self.path, f"{_WRITE}=*" + "/*=*" * depth
        )
        return [
            f"{self.path}/{subdir}" for subdir in all_dirs if subdir not in active_dirs
        ]

    def _blank(self, number: int) -> _Version:
        parallelism = max(self.spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
        return _Version(
            number, int(self.spark.conf.get(BUCKETS_CONFIG_KEY, str(parallelism))), {}
        )

    def _latest_number(self) -> int:
        file_names = files.list_directory(self.spark, f"{self.path}/{_VERSIONS_DIR}")
        return max(
            (int(name.split(".")[0]) for name in file_names if name[0].isdigit()),
            default=0,
        )

    def _current(self) -> _Version:
        if version_number := self._latest_number():
            path = f"{self.path}/{_VERSIONS_DIR}/{_version_file_name(version_number)}"
            return _Version(**json.loads(files.read_text(self.spark, path)))
        if files.glob_relative_paths(
            self.spark, self.path, f"{self.spec.partition or _UNPARTITIONED_PART}=*"
        ):
            raise ValueError(
                f"{self.path} has no versions; pass its rows to replace() once"
            )
        return self._blank(0)

    def _placement(self, version: _Version) -> dict[str, str]:
        """Map the partition and bucket columns to the SQL expressions that compute them."""
        part_exprs = {
            self.spec.partition or _UNPARTITIONED_PART: self.spec.partition or "0"
        }
        if bucket_key := self.spec.bucket_by:
            part_exprs[_BUCKET] = f"pmod(xxhash64({bucket_key}), {version.buckets})"
        return part_exprs

    def _commit(
        self,
        base: _Version,
        rows: DataFrame,
        emptied: set[str] | None = None,
        shuffle: bool = True,
    ) -> int:
        """Write ``rows`` and commit a version that replaces the affected parts of ``base``.

        If ``emptied`` is given, those partitions and the ones present in ``rows`` are overwritten
        entirely rather than bucket by bucket.
        """
        new_parts, row_count = self._write(base, rows, shuffle)
        overwritten = (
            set()
            if emptied is None
            else emptied | set(map(_parse_partition_value, new_parts))
        )
        empty = {
            f"{next(iter(self._placement(base)))}={value}": None
            for value in emptied or ()
        }

        def is_replaced(part: str) -> bool:
            return part in new_parts or _parse_partition_value(part) in overwritten

        with _commit_lock:
            latest = self._current()
            if set(latest.folders(is_replaced)) != set(base.folders(is_replaced)):
                raise OSError(
                    f"another job has changed the same rows of {self.spec.name}"
                )
            unchanged = {
                part: write
                for part, write in latest.parts.items()
                if not is_replaced(part)
            }
            self._publish(latest, unchanged | empty | new_parts)
        return row_count

    def _write(
        self, base: _Version, rows: DataFrame, shuffle: bool = True
    ) -> tuple[dict[str, str], int]:
        """Write ``rows`` to a new directory and return the parts written and the row count."""
        part_exprs = self._placement(base)
        write_dir = f"{_WRITE}=w{uuid4().hex}"
        rows = rows.selectExpr(*self.spec.casts)
        rows = rows.withColumns(
            {name: F.expr(expr) for name, expr in part_exprs.items()}
        )
        if (
            shuffle
            and self.spec.rebalance
            and (self.spec.partition or self.spec.bucket_by)
        ):
            # Unlike repartition, rebalance splits a large partition across multiple tasks.
            rows = rows.hint("rebalance", *part_exprs)
        rows, observation = observe_metrics(rows)
        rows.write.partitionBy(*part_exprs).parquet(
            f"{self.path}/{write_dir}", compression="zstd"
        )
        pattern = "/".join(f"{name}=*" for name in part_exprs)
        parts = files.glob_relative_paths(
            self.spark, f"{self.path}/{write_dir}", pattern
        )
        return dict.fromkeys(parts, write_dir), observation.get["rows"]

    def _publish(self, previous: _Version, parts: dict[str, str | None]) -> None:
        version = _Version(previous.number + 1, previous.buckets, parts)
        name = _version_file_name(version.number)
        content = json.dumps(version._asdict(), indent=0)
        files.write_new_file(
            self.spark, f"{self.path}/{_VERSIONS_DIR}", name, content.encode()
        )

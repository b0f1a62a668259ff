"""Skew-resistant joins for tables dominated by a hot key, such as a clearing account."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import get_broadcast_threshold, get_shuffle_partitions

SALT = "_salt"
# Upper bound on both the number of hot keys and the number of salt buckets per key.
MAX_SALTS = 1_000

_CHUNK_ROWS = 10_000

# Per-row overhead in a broadcast table: one index entry, plus a slot per column.
_ROW_OVERHEAD_BYTES = 16
_COLUMN_OVERHEAD_BYTES = 4


def fits_broadcast(table: DataFrame, rows: int, extra_bytes: int = 0) -> bool:
    """Return whether a table of at most ``rows`` rows fits the session's broadcast threshold.

    Row size is estimated from the schema, which assumes short strings and single-element arrays.
    ``extra_bytes`` is the additional size per row to allow for longer values.
    """
    overhead = _ROW_OVERHEAD_BYTES + _COLUMN_OVERHEAD_BYTES * len(table.columns)
    row_bytes = table._jdf.schema().defaultSize() + overhead + extra_bytes
    return rows * row_bytes <= get_broadcast_threshold(table.sparkSession)


@dataclass(frozen=True)
class Salting:
    """Splits the hot keys of a join over several tasks by adding ``SALT`` to the join key.

    ``ways`` is the number of salt buckets for a row's key, which is 1 unless the key is hot.
    """

    ways: Column

    @property
    def is_hot(self) -> Column:
        return self.ways > 1

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign a salt to each fact row.

        The salt is derived from the input partition ID. Unlike a row hash, it also separates
        identical rows, and unlike a random number, it is stable across task retries.
        """
        return facts.withColumn(SALT, F.spark_partition_id() % self.ways)

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate the rows of hot keys once per salt bucket."""
        return table.withColumn(SALT, F.explode(F.sequence(F.lit(0), self.ways - 1)))


def _max_salt_buckets(facts: DataFrame) -> int:
    """Return the number of salt buckets for a key value shared by every fact row."""
    return min(4 * get_shuffle_partitions(facts.sparkSession), MAX_SALTS)


def _build_salting(key: str, buckets_by_hash: dict[int, int]) -> Salting:
    """Build a ``Salting`` from a mapping of key hash to salt bucket count."""
    if not buckets_by_hash:
        return Salting(F.lit(1))
    hash_sql = f"xxhash64({key})"
    hot_hashes = ", ".join(map(str, buckets_by_hash))
    entries = ", ".join(
        f"{key_hash}L, {num_buckets}"
        for key_hash, num_buckets in buckets_by_hash.items()
    )
    return Salting(
        F.expr(
            f"if({hash_sql} in ({hot_hashes}), nvl(map({entries})[{hash_sql}], 1), 1)"
        )
    )


class HotKeys:
    """Detects values frequent enough to dominate a task, for several keys of one fact table.

    Each key is one or more comma-separated SQL expressions. Detection runs lazily, in fixed memory
    and for all keys at once. One pass finds candidates, including many false positives, and a
    second counts them. Each value gets salt buckets in proportion to its share of the rows, so a
    key gets fewer than ``MAX_SALTS`` additional buckets across all of its values.
    """

    def __init__(self, facts: DataFrame, *keys: str):
        self._facts = facts
        self._keys = keys
        self._ways = _max_salt_buckets(facts)

    @cached_property
    def _parts(self) -> dict[str, dict[int, int]]:
        """For each key, a mapping from the hash of each hot value to its salt bucket count."""
        hashes = self._facts.selectExpr(
            *[
                f"xxhash64({key}) as key_{key_index}"
                for key_index, key in enumerate(self._keys)
            ]
        )
        frequent_items = hashes.freqItems(hashes.columns, 1 / self._ways).first()
        candidates = ", ".join(
            f"if({name} in ({', '.join(map(str, values)) or 'null'}), {name}, null)"
            for name, values in zip(hashes.columns, frequent_items, strict=True)
        )
        hash_counts = (
            hashes.selectExpr(f"posexplode(array({candidates})) as (number, digest)")
            .groupBy("number", "digest")
            .count()
            .collect()
        )
        total_rows = sum(
            row_count for key_index, _, row_count in hash_counts if key_index == 0
        )
        bucket_counts = {key: {} for key in self._keys}
        for key_index, key_hash, row_count in hash_counts:
            if key_hash is not None and row_count * self._ways > total_rows:
                bucket_counts[self._keys[key_index]][key_hash] = ceil(
                    row_count * self._ways / total_rows
                )
        return bucket_counts

    def salting(self, key: str, key_alias: str | None = None) -> Salting:
        """Return the salting for a join on ``key``, read from the column ``key_alias`` if given."""
        return _build_salting(key_alias or key, self._parts[key])


def detect_salting(facts: DataFrame, keys: Sequence[str]) -> Salting:
    """Scan the facts for hot keys and return the salting for a single join."""
    key = ", ".join(keys)
    return HotKeys(facts, key).salting(key)


def counted_salting(counts: DataFrame, key: str, rows: str) -> Salting:
    """Build a ``Salting`` from precomputed ``rows`` per key, without scanning the facts."""
    max_buckets = _max_salt_buckets(counts)
    hash_counts = counts.selectExpr(f"xxhash64({key}) as digest", f"{rows} as tally")
    (total_rows,) = hash_counts.selectExpr("nvl(sum(tally), 0)").first()
    hot_keys = hash_counts.filter(F.col("tally") * max_buckets > total_rows).collect()
    return _build_salting(
        key,
        {
            key_hash: ceil(row_count * max_buckets / total_rows)
            for key_hash, row_count in hot_keys
        },
    )


def join_on(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on shared key columns and an optional extra condition, keeping one copy of the keys."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = F.expr(
        " and ".join(
            f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    joined = facts.join(table.withColumnsRenamed(key_aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.nvl(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    table_rows: int,
    how: str = "left",
    condition: Column | None = None,
    salting: Callable[[], Salting] | None = None,
    extra_bytes: int = 0,
) -> DataFrame:
    """Join skewed facts to a lookup table of at most ``table_rows`` rows.

    If the table passes ``fits_broadcast``, it is broadcast to avoid shuffling the facts. Otherwise
    the hot keys are salted. ``how`` can be any join type that returns no unmatched lookup rows. If
    the facts are expensive to compute, pass ``salting`` to skip the scan for hot keys.
    """
    if fits_broadcast(table, table_rows, extra_bytes):
        return join_on(facts, F.broadcast(table), keys, how, condition)
    key_salting = salting() if salting else detect_salting(facts, keys)
    joined = join_on(
        key_salting.spread(facts),
        key_salting.replicate(table),
        [*keys, SALT],
        how,
        condition,
    )
    return joined.drop(SALT)


def expand_ranges(
    ranges: DataFrame, start: str, end: str, index_column: str
) -> DataFrame:
    """Explode each row into one row per ``index_column`` value from ``start`` to ``end`` inclusive.

    Long ranges are split into chunks and repartitioned before they are fully exploded.
    """
    chunks = ranges.withColumn(
        index_column, F.expr(f"explode(sequence({start}, {end}, {_CHUNK_ROWS}))")
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(ranges.sparkSession), *chunks.columns
    )
    chunk_end = f"least({end}, {index_column} + {_CHUNK_ROWS - 1})"
    return repartitioned.withColumn(
        index_column, F.expr(f"explode(sequence({index_column}, {chunk_end}))")
    )

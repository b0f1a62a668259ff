"""The six detail tables that the marts and reports are computed from."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schemas
from ledgerspark.schemas import TableSpec
from ledgerspark.sources.tables import read_flat


@dataclass(frozen=True)
class Ledger:
    """Storage-independent access to the detail tables. Each table is read lazily on access."""

    read: Callable[[TableSpec], DataFrame]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Ledger":
        """Create a ledger from a directory containing one ``<name>.parquet`` per table."""
        return cls(cache(partial(read_flat, spark, folder)))

    def with_tables(self, overrides: Mapping[TableSpec, DataFrame]) -> "Ledger":
        """Return a copy of this ledger with the given tables overridden."""
        by_name = {spec.name: df for spec, df in overrides.items()}
        return Ledger(
            lambda spec: by_name[spec.name] if spec.name in by_name else self.read(spec)
        )

    @property
    def postings(self) -> DataFrame:
        return self.read(schemas.TIMED_POSTINGS)

    @property
    def snapshots(self) -> DataFrame:
        return self.read(schemas.SNAPSHOTS)

    @property
    def accounts(self) -> DataFrame:
        return self.read(schemas.ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.read(schemas.CURRENCIES)

    @property
    def rates(self) -> DataFrame:
        return self.read(schemas.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.read(schemas.CHART)

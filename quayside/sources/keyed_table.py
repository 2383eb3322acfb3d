"""A versioned table with upserts by key, stored as plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from quayside.operators.dedup import first_per_key
from quayside.session import create_local_dataframe
from quayside.sources import files
from quayside.sources.parquet import CODEC, list_partition_values

_VERSION = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes a delta version, and reads return the latest row per key.

    A version is committed once its completion marker is written, and updates never modify earlier versions.
    An interrupted write therefore leaves the previous state readable, and retrying a version is idempotent.
    Once a read would have to merge `max_versions` versions, the next upsert compacts them into a full snapshot.
    Concurrent writers are not supported.

    After writing a snapshot, the writer deletes any versions it created that neither the current nor the
    previous table state needs. Versions created by earlier writers are never deleted.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    max_versions: int = 32
    _own_versions: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to version `before`."""
        versions = self._live_versions(before)
        if not versions:
            return create_local_dataframe(self.spark, [], self.columns)
        reader = self.spark.read.schema(f"{self.columns}, {_VERSION} bigint").option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, versions))
        if len(versions) > 1:
            df = first_per_key(df, self.keys, [desc(_VERSION)])
        return df.drop(_VERSION)

    def upsert(self, updates: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key. `updates` must contain at most one row per key."""
        prior_versions = self._live_versions(version)
        if version is None:
            version = max(prior_versions, default=-1) + 1
        if len(prior_versions) < self.max_versions:
            self._store(updates, version, is_whole=not prior_versions)
        else:
            combined = updates.withColumn("_age", lit(0)).unionByName(
                self.read(version).withColumn("_age", lit(1))
            )
            self.replace(first_per_key(combined, self.keys, ["_age"]), version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing `df` as a full snapshot."""
        self._store(df, version, is_whole=True)

    def _store(self, df: DataFrame, version: int, is_whole: bool) -> None:
        version_dir = self._folder(version)
        if not files.exists(self.spark, version_dir):
            self._own_versions.add(version)
        df.to(StructType.fromDDL(self.columns)).write.mode("overwrite").parquet(
            version_dir, compression=CODEC
        )
        files.write_completion_marker(self.spark, version_dir, is_whole=is_whole)
        if is_whole:
            self._retire(before=min(self._live_versions(version), default=version))

    def _retire(self, before: int) -> None:
        for version in sorted(
            version for version in self._own_versions if version < before
        ):
            files.remove_own_folder(self.spark, self._folder(version))
            self._own_versions.remove(version)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _live_versions(self, before: int | None) -> list[int]:
        """Return committed versions, newest first, back to and including the latest full snapshot."""
        versions = []
        for version in reversed(list_partition_values(self.spark, self.path, _VERSION)):
            if before is not None and version >= before:
                continue
            if marker := files.read_completion_marker(
                self.spark, self._folder(version)
            ):
                versions.append(version)
                if marker["is_whole"]:
                    break
        return versions

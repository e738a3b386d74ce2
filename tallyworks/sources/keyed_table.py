"""A Parquet table with one current row per key, for jobs that update their results incrementally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.sources.publishing import Version, live_versions, publishing


class KeyedTable:
    """A merge-on-read table on plain files. Each upsert writes only changed rows; reads take the latest row per key.

    Upsert cost therefore scales with the changes rather than the table size. Every ``compact_every``
    upserts, the table is compacted into a full snapshot, which bounds the number of versions a reader must merge.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 10,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every

    def last_version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return next((version.number for version in self.live_versions()), None)

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the table, newest first. Older directories are safe to expire."""
        return live_versions(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Key filters are pushed down to the files, which are sorted by key."""
        return self._read(self.live_versions())

    def upsert(self, df: DataFrame, version: int) -> None:
        """Atomically insert or update the rows in ``df``, which must have at most one row per key.

        Versions must increase. An already committed version is skipped, so replaying a batch is idempotent.
        """
        self._upsert(df, version, self.live_versions())

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table. Like :meth:`upsert`, but also deletes keys that are missing from ``df``."""
        if (last_version := self.last_version()) is None or version > last_version:
            self._upsert(df, version, [])

    def add(
        self,
        increments_df: DataFrame,
        version: int,
        agg_exprs: Mapping[str, str],
        among: Column | None = None,
    ) -> None:
        """Aggregate each key's increments with its stored row using the SQL ``agg_exprs``, and upsert the result.

        In the expressions, ``_changed`` is true for an increment and null for a stored row. ``among`` is a predicate
        that avoids a full table scan; every key in ``increments_df`` must satisfy it.
        """
        versions = self.live_versions()
        dfs = [increments_df.withColumn("_changed", F.lit(True))]
        if versions:
            dfs.append(
                self._read(versions)
                if among is None
                else self._read(versions).filter(among)
            )
        merged_df = aggregate(
            union_all(dfs), self.keys, **agg_exprs, _changed="bool_or(_changed)"
        )
        self._upsert(merged_df.filter("_changed").drop("_changed"), version, versions)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        stored_df = self.spark.read.parquet(*(version.path for version in versions))
        return (
            stored_df.drop("_version")
            if len(versions) == 1
            else self._newest(stored_df)
        )

    def _upsert(self, df: DataFrame, version: int, versions: Sequence[Version]) -> None:
        if versions and version <= versions[0].number:
            return
        versioned_df = _with_version(df, version)
        should_compact = len(versions) >= self.compact_every
        if should_compact:
            stored_df = self.spark.read.schema(versioned_df.schema).parquet(
                *(previous.path for previous in versions)
            )
            versioned_df = _with_version(
                self._newest(versioned_df.unionByName(stored_df)), version
            )
        with publishing(
            self.spark,
            self.path,
            version,
            "full" if should_compact or not versions else "changes",
        ) as version_dir:
            versioned_df.sortWithinPartitions(*self.keys).write.parquet(version_dir)

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "_version"]
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return (
            df.groupBy(*self.keys)
            .agg(F.max("_version"), *latest_values)
            .select(*columns)
        )


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("_version", F.lit(version).cast("bigint"))

"""A merge-on-read Parquet table whose upsert cost scales with the size of the change, not of the table."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscope import storage
from tillscope.schemas import MARKET_MONTH_KEY
from tillscope.skew import (
    already_stored,
    broadcast_if_small,
    filter_by_market,
    skew_join,
)

# Exceeding this segment count triggers compaction of the newest segments.
MAX_SEGMENTS = 16


@dataclass(frozen=True)
class RevisableTable:
    """A table made of immutable segments. Concurrent writers are not supported.

    Each update writes a segment with the new rows and a tombstone for each key whose older rows are
    superseded. The update is committed atomically through a small commit file that lists the active
    segments, so readers always see a consistent snapshot, even if a writer fails partway through.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: list[str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RevisableTable":
        """Open the table that a refresh or streaming job maintains in ``folder``."""
        version, commit = _find_latest_commit(spark, folder)
        if not version:
            raise FileNotFoundError(f"no table has been committed in {folder}")
        return cls(spark, folder, commit["schema"], commit["key"])

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first write and unaffected by later updates."""
        return (
            self._resolve(self.segments())
            .filter(~F.col("_tombstone"))
            .drop("_version", "_tombstone")
        )

    def segments(self) -> list[str]:
        """List the active segment folders in ``data``, oldest first. Others serve only readers of older snapshots."""
        return _find_latest_commit(self.spark, self.folder)[1].get("segments", [])

    def is_seeded(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.segments())

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows. This is a no-op if the table is already seeded."""
        if not self.is_seeded():
            self._append(rows.withColumn("_tombstone", F.lit(False)))

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching ``keys`` and insert ``rows``.

        ``keys`` must include the key of every new row, which makes the call idempotent.
        """
        tombstones = keys.select(*self.key, F.lit(True).alias("_tombstone"))
        self._append(
            rows.withColumn("_tombstone", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        )
        if len(self.segments()) > MAX_SEGMENTS:
            self._merge_newest()

    def _append(self, changes: DataFrame) -> None:
        version, commit = _find_latest_commit(self.spark, self.folder)
        self._commit(
            commit.get("segments", []),
            changes.withColumn("_version", F.lit(version + 1)),
        )

    def _merge_newest(self) -> None:
        """Compact from the oldest segment no larger than all newer ones combined, to limit write amplification."""
        segments = self.segments()
        sizes = [
            storage.get_size_bytes(self.spark, self._path(name)) for name in segments
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted = self._resolve(segments[start:])
        self._commit(
            segments[:start],
            compacted if start else compacted.filter(~F.col("_tombstone")),
        )

    def _resolve(self, segments: list[str]) -> DataFrame:
        """Return the rows and tombstones in ``segments`` not superseded by a later tombstone in those segments."""
        all_rows = self._scan(segments)
        tombstones = self._scan(segments[1:]).filter("_tombstone")
        if len(segments) < 2:
            return all_rows
        if not set(MARKET_MONTH_KEY) <= set(self.key):
            return self._uncancelled(all_rows, tombstones)
        # Only rows older than the latest tombstone for their market and month need a join on the full key.
        months = (
            tombstones.dropna(subset="date")
            .groupBy(*MARKET_MONTH_KEY)
            .agg(F.max("_version").alias("version"))
        )
        versions_by_month = F.map_from_entries(
            F.collect_list(F.struct("date", "version"))
        ).alias("_versions")
        markets = broadcast_if_small(
            months.groupBy("market_id").agg(versions_by_month), already_stored
        )
        is_older = F.col("_version") < F.try_element_at("_versions", "date")
        current_rows = filter_by_market(all_rows, markets, is_older, "left_anti")
        if set(self.key) == set(MARKET_MONTH_KEY):
            return current_rows
        return current_rows.unionByName(
            self._uncancelled(filter_by_market(all_rows, markets, is_older), tombstones)
        )

    def _uncancelled(self, rows: DataFrame, tombstones: DataFrame) -> DataFrame:
        latest_tombstones = tombstones.groupBy(*self.key).agg(
            F.max("_version").alias("_since")
        )
        is_current = F.col("_version") >= F.coalesce("_since", F.lit(0))
        return (
            skew_join(rows, latest_tombstones.hint("merge"), self.key)
            .filter(is_current)
            .select(*rows.columns)
        )

    def _commit(self, kept: list[str], segment: DataFrame) -> None:
        version = _find_latest_commit(self.spark, self.folder)[0] + 1
        segment_name = f"{version}-{uuid.uuid4().hex}"
        segment.to(self._stored_schema()).write.parquet(self._path(segment_name))
        commit = {
            "schema": self.schema,
            "key": self.key,
            "segments": [*kept, segment_name],
        }
        storage.write_note(
            self.spark, _commit_path(self.folder, version), json.dumps(commit)
        )

    def _scan(self, segments: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self._stored_schema()).parquet(
            *map(self._path, segments)
        )
        return rows if segments else rows.limit(0)

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _version BIGINT, _tombstone BOOLEAN")

    def _path(self, segment: str) -> str:
        return storage.join_path(self.folder, "data", segment)


def _commit_path(folder: str, version: int) -> str:
    return storage.join_path(folder, "commits", f"{version}.json")


def _find_latest_commit(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Find the latest version and its commit by exponential search. Versions are contiguous and start at 1."""
    version, step = 0, 1
    while step:
        if storage.exists(spark, _commit_path(folder, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version, json.loads(
        storage.read_metadata_file(spark, _commit_path(folder, version)) or "{}"
    )

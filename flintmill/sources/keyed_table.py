"""A Parquet table with one record per key that supports overwrites and upserts alongside concurrent reads."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flintmill.filesystem import (
    get_folder_size,
    join_path,
    path_exists,
    write_small_file_atomically,
    read_small_file,
)
from flintmill.operators.upsert import latest_updates, upsert_keyed
from flintmill.sources.tables import create_local_dataframe

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _TablePart(NamedTuple):
    """A manifest entry describing a snapshot or change set folder and the columns it contains."""

    kind: str
    folder: str
    columns: list[str]
    size_bytes: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path``, made up of a snapshot and subsequent change sets.

    An upsert writes only the updated rows. Once there are ``max_change_sets`` change sets, the most recent are
    compacted. The snapshot is rewritten only when the changes reach ``rewrite_ratio`` of its size, so streaming
    cost scales with update volume rather than table size. Each write commits a versioned manifest of the live
    folders, so a failed write leaves the table unchanged and superseded folders are ignored. Their cleanup is
    left to the storage retention policy. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    newest_by: tuple[str, ...] = ()
    max_change_sets: int = 8
    rewrite_ratio: float = 0.5

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions() > 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key. Missing columns are set to null."""
        self._commit([self._write(df.to(self.schema), _SNAPSHOT)])

    def upsert(self, updates: DataFrame) -> None:
        """Upsert one row per key, overwriting the supplied columns and preserving the rest."""
        parts = [
            *self._live_parts(),
            self._write(updates.to(self._fields(updates.columns)), _CHANGES),
        ]
        needs_compaction = (
            sum(part.kind == _CHANGES for part in parts) >= self.max_change_sets
        )
        self._commit(self._compacted(parts) if needs_compaction else parts)

    def read(self) -> DataFrame:
        """Read the current version, isolated from later writes. The result is empty before the first write."""
        return self._merged(self._live_parts(), lit(True))

    def fetch(self, key: object) -> DataFrame:
        """Return the record for ``key``, if any. Unlike filtering ``read()``, this pushes the predicate to the scans."""
        return self._merged(self._live_parts(), col(self.key) == key)

    def _merged(self, parts: list[_TablePart], key_filter: Column) -> DataFrame:
        merged_df = create_local_dataframe(self.spark, [], self.schema)
        # Merge consecutive change sets with the same columns first, so the snapshot is shuffled once per group.
        for (kind, _), group in groupby(
            parts, key=lambda part: (part.kind, part.columns)
        ):
            latest_df = latest_updates(
                [self._scan(part).where(key_filter) for part in group],
                self.key,
                self.newest_by,
            )
            merged_df = (
                latest_df
                if kind == _SNAPSHOT
                else upsert_keyed(merged_df, latest_df, self.key, self.newest_by)
            )
        return merged_df

    def _compacted(self, parts: list[_TablePart]) -> list[_TablePart]:
        """Compact the parts. Change sets with different columns can only be merged by rewriting the snapshot."""
        *older, newest = parts
        to_compact = [newest]
        while older and (older[-1].kind, older[-1].columns) == (
            _CHANGES,
            newest.columns,
        ):
            # To limit write amplification, skip a large change set until the newer ones add up to its size.
            if len(to_compact) > 1 and older[-1].size_bytes > _sum_size_bytes(
                to_compact, _CHANGES
            ):
                break
            to_compact.insert(0, older.pop())
        if len(to_compact) == 1 or _sum_size_bytes(
            parts, _CHANGES
        ) >= self.rewrite_ratio * _sum_size_bytes(parts, _SNAPSHOT):
            return [self._write(self._merged(parts, lit(True)), _SNAPSHOT)]
        return [
            *older,
            self._write(
                latest_updates(
                    [*map(self._scan, to_compact)], self.key, self.newest_by
                ),
                _CHANGES,
            ),
        ]

    def _fields(self, columns: list[str]) -> StructType:
        return StructType([self.schema[column] for column in columns])

    def _scan(self, part: _TablePart) -> DataFrame:
        return self.spark.read.schema(self._fields(part.columns)).parquet(
            join_path(self.path, part.folder)
        )

    def _write(self, df: DataFrame, kind: str) -> _TablePart:
        folder = f"{kind}-{uuid.uuid4().hex}"
        df.write.parquet(join_path(self.path, folder))
        return _TablePart(
            kind,
            folder,
            df.columns,
            get_folder_size(self.spark, join_path(self.path, folder)),
        )

    def _live_parts(self) -> list[_TablePart]:
        version_count = self._versions()
        manifest = (
            json.loads(read_small_file(self.spark, self._listing(version_count - 1)))
            if version_count
            else []
        )
        return [_TablePart(**part) for part in manifest]

    def _commit(self, parts: list[_TablePart]) -> None:
        write_small_file_atomically(
            self.spark,
            self._listing(self._versions()),
            json.dumps([part._asdict() for part in parts]),
        )

    def _versions(self) -> int:
        """Count the committed versions, using exponential search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not path_exists(self.spark, self._listing(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _listing(self, version: int) -> str:
        return join_path(self.path, "versions", f"{version:08d}.json")


def _sum_size_bytes(parts: list[_TablePart], kind: str) -> int:
    return sum(part.size_bytes for part in parts if part.kind == kind)

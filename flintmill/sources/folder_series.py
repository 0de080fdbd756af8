"""Numbered Parquet folders that support retrying failed writes without overwriting existing data."""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flintmill.filesystem import join_path, glob_paths


class CommittedFolder(NamedTuple):
    """A successfully written folder in a series."""

    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class FolderSeries:
    """A series with a unique folder per write attempt. Readers see one committed attempt per sequence number."""

    root: str

    def write(self, df: DataFrame, sequence_number: int, kind: str) -> None:
        """Write ``df`` to a new folder for ``sequence_number``. It is committed once its ``_SUCCESS`` marker exists."""
        folder = join_path(
            self.root, f"{kind}-{sequence_number:08d}-{uuid.uuid4().hex}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)

    def entries(self, spark: SparkSession) -> list[CommittedFolder]:
        """Return one committed folder per sequence number, in ascending order."""
        committed: dict[int, CommittedFolder] = {}
        for marker_path in glob_paths(spark, join_path(self.root, "*-*-*", "_SUCCESS")):
            folder = marker_path.rpartition("/")[0]
            kind, sequence_number, _ = folder.rpartition("/")[2].rsplit("-", 2)
            committed.setdefault(
                int(sequence_number),
                CommittedFolder(int(sequence_number), kind, folder),
            )
        return sorted(committed.values())

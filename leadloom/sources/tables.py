"""Output tables with atomic commits that tolerate job failures and retries.

Every write is a plain Parquet write to a hidden staging folder. On commit, that folder is renamed
to ``<table>/version=N`` and gets a commit marker listing the folders that now make up the table.
This library reads from the latest marker, so it never sees a partial write. Replaced data is
archived in ``<table>/_superseded``, which Parquet readers skip, so they do not see duplicates
either. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from leadloom.operators.joins import apply_bloom_filter
from leadloom.sources.paths import SUPERSEDED, StoragePath

logger = logging.getLogger(__name__)

_VERSION = "version"
_COMMIT_MARKER = "_COMPLETE"
_NUM_HASH_PARTITIONS = 6


class StagedWrite(NamedTuple):
    """Rows that have been written but not yet committed to a table."""

    folder: StoragePath
    schema: StructType

    def read(self) -> DataFrame:
        """Read the staged rows."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.uri)

    def part(self, name: str, columns: Sequence[str]) -> StagedWrite:
        """Return one partition, such as ``kind=row``, as a staged write with only `columns`."""
        (self.folder / name).make_folder()
        return StagedWrite(
            self.folder / name, StructType([self.schema[column] for column in columns])
        )


class Table:
    """Base class for versioned tables. Subclasses differ in which folders a write retains."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return "schema" in self._marker()

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        marker = self._marker()
        return self._scan(marker, marker["folders"]).drop(_VERSION)

    def notes(self) -> dict:
        """Return the latest commit's metadata, which a restarted job uses to resume."""
        return self._marker()["notes"]

    def superseded(self) -> list[str]:
        """List the archived folders, which a retention job can expire."""
        return [folder.uri for folder in (self.path / SUPERSEDED).children()]

    @contextmanager
    def draft(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[StagedWrite]:
        """Stage rows in a hidden folder. Uncommitted data is deleted when the context exits."""
        with self.path.temporary_folder("_draft") as staging_folder:
            df.write.parquet(
                (staging_folder / "rows").uri, partitionBy=list(partition_by) or None
            )
            yield StagedWrite(staging_folder / "rows", df.schema)

    def tidy(self) -> None:
        """Archive any remaining folders that the latest commit superseded."""
        marker = self._marker()
        active_versions = {folder.partition("/")[0] for folder in marker["folders"]}
        older_versions = {
            f"{_VERSION}={n}" for n in self._numbers() if n < marker[_VERSION]
        }
        for folder in [
            *(older_versions - active_versions),
            *marker.get("replaced", []),
        ]:
            if (self.path / folder).exists():
                (self.path / folder).move_to(
                    self.path / SUPERSEDED / folder.replace("/", "-")
                )

    def _numbers(self) -> list[int]:
        name_parts = (child.name.partition("=") for child in self.path.children())
        return sorted(int(version) for key, _, version in name_parts if key == _VERSION)

    def _marker(self) -> dict:
        for version in reversed(self._numbers()):
            marker_path = self.path / f"{_VERSION}={version}" / _COMMIT_MARKER
            if marker_path.exists():
                return json.loads(marker_path.read_text()) | {_VERSION: version}
        return {_VERSION: 0, "folders": [], "notes": {}}

    def _commit(
        self, staged: StagedWrite, replaced: list[str], notes: dict, by_part: bool
    ) -> list[str]:
        """Commit a staged write in place of `replaced`, tracked as one folder or per partition."""
        self.tidy()
        name = f"{_VERSION}={max(self._numbers(), default=0) + 1}"
        parts = [
            f"{name}/{child.name}"
            for child in staged.folder.children()
            if "=" in child.name
        ]
        added = parts if by_part else [name]
        retained = [
            folder for folder in self._marker()["folders"] if folder not in replaced
        ]
        marker = {
            "schema": staged.schema.jsonValue(),
            "folders": retained + added,
            "replaced": replaced,
            "notes": notes,
        }
        staged.folder.move_to(self.path / name)
        (self.path / name / _COMMIT_MARKER).create_text(json.dumps(marker))
        logger.info("wrote %s", (self.path / name).uri)
        return added

    def _scan(self, marker: dict, folders: list[str]) -> DataFrame:
        if "schema" not in marker:
            raise FileNotFoundError(f"no completed write under {self.path.uri}")
        schema = StructType.fromJson(marker["schema"]).add(_VERSION, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path.uri)
        return reader.parquet(*((self.path / name).uri for name in folders)).select(
            *schema.names
        )


class SnapshotTable(Table):
    """A table that is fully replaced by each write."""

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        with self.draft(df, partition_by) as staged:
            self.commit(staged, **notes)
        return self.read()

    def commit(self, staged: StagedWrite, **notes) -> None:
        """Commit a staged write as the new snapshot."""
        self._commit(staged, self._marker()["folders"], notes, by_part=False)
        self.tidy()


class AppendTable:
    """A plain Parquet folder with exactly-once appends.

    Each write is committed to the ``_journal`` table before its files are moved into the folder.
    After an interruption, `recover` moves the rest. The journal holds only the latest write.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = StoragePath(spark, path)
        self._journal = SnapshotTable(spark, (self.path / "_journal").uri)
        self.exists = self._journal.exists
        self.notes = self._journal.notes
        self.draft = self._journal.draft

    def append(self, df: DataFrame, partition_by: Sequence[str] = (), **notes) -> None:
        """Append all rows of `df`, or none if the job is interrupted before the commit."""
        with self.draft(df, partition_by) as staged:
            self.commit(staged, **notes)

    def commit(self, staged: StagedWrite, **notes) -> None:
        """Append the Parquet files of a staged write, preserving their relative paths."""
        self.recover()
        self._journal.commit(staged, **notes)
        self.recover()

    def recover(self) -> None:
        """Finish the latest write by moving any committed files from the journal to the table."""
        for name in self._journal._marker()["folders"]:
            journal_folder = self._journal.path / name
            for file in journal_folder.files_ending(".parquet"):
                (journal_folder / file).move_to(self.path / file)

    def read(self) -> DataFrame:
        """Read all appended rows."""
        schema = self._journal.read().schema
        return StagedWrite(self.path, schema).read().select(*schema.names)


class DailyTable(Table):
    """A table partitioned by ``log_day``, where a write replaces only the specified days."""

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace the partitions for `days` with `df`, which must not contain any other days."""
        partitions = {f"log_day={day}" for day in days}
        replaced = [
            old
            for old in self._marker()["folders"]
            if old.partition("/")[2] in partitions
        ]
        notes = {"days": sorted(map(str, {*self.days(), *days}))}
        with self.draft(df, ["log_day"]) as staged:
            self._commit(staged, replaced, notes, by_part=True)
        self.tidy()

    def days(self) -> list[date]:
        """Return the days that have been written, in ascending order."""
        return [date.fromisoformat(day) for day in self.notes().get("days", [])]


class UpsertTable(Table):
    """A merge-on-read table with one current row per key, where a write stores only changed rows.

    The table is partitioned by `part`, an integer derived from the key (by default, from its hash).
    A partition's oldest folder is its *base* and later folders are *deltas*; a full read ranks only
    the delta rows. Compaction is staggered: each partition has its deltas merged into a new base
    once every `max_changes` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_changes: int = 12,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.max_changes = max_changes
        self.part = (
            pmod(xxhash64(*key), lit(_NUM_HASH_PARTITIONS)) if part is None else part
        )

    def upsert(self, changes: DataFrame, **notes) -> set[int]:
        """Upsert `changes`, which must have one row per key, and return the affected partitions."""
        notes["n_upserts"] = self.notes().get("n_upserts", 0) + 1
        written_folders = self._write(changes, [], notes)
        to_compact = {
            part: folders
            for part, folders in _group_by_partition(self._marker()["folders"]).items()
            if len(folders) > 1 and (notes["n_upserts"] + part) % self.max_changes == 0
        }
        if to_compact:
            self._write(self.read(to_compact), sum(to_compact.values(), []), notes)
        return set(_group_by_partition(written_folders))

    def read(
        self, parts: Collection[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally filtered by `parts` or `keys`."""
        if keys is not None:
            return self._matching(self.read_for_join(keys, parts), keys, "semi")
        base, deltas = self._base_and_changes(parts)
        unchanged = self._matching(base.drop(_VERSION), deltas, "anti")
        return unchanged.unionByName(self._newest(deltas))

    def read_for_join(
        self, keys: DataFrame | None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest rows for `keys`, plus false positives that a join on `keys` will drop.

        A Bloom filter is first applied to both base and deltas. The remaining rows are shuffled
        once, by key, so the join needs no further shuffle. If `keys` is None, the filter is skipped.
        """
        base, deltas = self._base_and_changes(parts)
        df = base.unionByName(deltas)
        return self._newest(
            df if keys is None else apply_bloom_filter(df, keys, self.key)
        )

    def _base_and_changes(
        self, parts: Collection[int] | None
    ) -> tuple[DataFrame, DataFrame]:
        marker = self._marker()
        by_part = _group_by_partition(marker["folders"])
        selected = [
            folders
            for part, folders in by_part.items()
            if parts is None or part in parts
        ]
        base = self._scan(marker, [folders[0] for folders in selected])
        return base, self._scan(
            marker, [folder for folders in selected for folder in folders[1:]]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_VERSION))
        )
        return (
            df.withColumn("age", row_number)
            .filter(col("age") == 1)
            .drop("age", _VERSION)
        )

    def _matching(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select(
            *(col(name).alias(f"wanted_{name}") for name in self.key)
        )
        join_condition = [
            col(name).eqNullSafe(col(f"wanted_{name}")) for name in self.key
        ]
        return df.join(join_keys, join_condition, how)

    def _write(self, df: DataFrame, replaced: list[str], notes: dict) -> list[str]:
        with self.draft(df.withColumn("part", self.part), ["part"]) as staged:
            return self._commit(
                staged._replace(schema=df.schema), replaced, notes, by_part=True
            )


def _group_by_partition(folders: list[str]) -> dict[int, list[str]]:
    by_part = defaultdict(list)
    for folder in folders:
        _, separator, part = folder.partition("/part=")
        if not separator:
            raise ValueError(
                f"{folder} is not divided into parts; build the table anew"
            )
        by_part[int(part)].append(folder)
    return by_part

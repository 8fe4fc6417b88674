"""Incrementally updated Parquet tables. Each update writes only the changed rows, never the whole table.

Each change is one commit with a label, such as a load or batch number. Writes are idempotent per
label, so an interrupted load is safe to replay. To limit the file count, every ``MERGE_AFTER``
commits at one level are compacted into one commit at the next level, so a row is rewritten only a
few times even in a long-running stream.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.operators.frames import filter_max_per_key, create_small_df
from chainring.operators.joins import KeySet
from chainring.sources.commits import COMMIT_NAME_PATTERN, Commit, CommitLog
from chainring.sources.tables import column_names

MERGE_AFTER = 32

# A compacted commit's label encodes its compaction level and the number of preceding commits it replaces.
_MERGED_LABEL_PATTERN = re.compile(r"merged-(?P<level>\d+)-replaces-(?P<count>\d+)")


def generate_unique_label(prefix: str) -> str:
    """Generate a unique label for a change that is derived from the table's state and therefore safe to retry."""
    return f"{prefix}-{uuid.uuid4().hex[:8]}"


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.columns = column_names(schema)
        self.commits = CommitLog(spark, path)
        self._stored_schema = schema
        self._partition_by = partition_by

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self.commits.latest(label) is not None

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self.commits.latest() is None

    def _store(self, change: DataFrame, label: str) -> None:
        """Commit a change. Compaction runs first, so the latest change can always be read on its own."""
        while True:
            recent_commits = self._live_commits()[-MERGE_AFTER:]
            if len(recent_commits) < MERGE_AFTER or _get_compaction_level(
                recent_commits[0]
            ) != _get_compaction_level(recent_commits[-1]):
                break
            compacted_df = self._without_replaced(self._scan(recent_commits)).drop(
                "commit"
            )
            self._write(
                compacted_df,
                f"merged-{_get_compaction_level(recent_commits[0]) + 1}-replaces-{len(recent_commits)}",
            )
        self._write(change, label)

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, label: str) -> None:
        with self.commits.write(label) as commit_dir:
            if self._partition_by:
                # Rebalance so small partitions produce one file and large ones are split across tasks.
                df.hint("rebalance", self._partition_by).write.partitionBy(
                    self._partition_by
                ).parquet(commit_dir)
            else:
                df.write.parquet(commit_dir)

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self.commits.finished():
            if match := _MERGED_LABEL_PATTERN.fullmatch(commit.label):
                del live_commits[-int(match["count"]) :]
            live_commits.append(commit)
        return live_commits

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self._stored_schema}, commit STRING"
        if not commits:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.commits.path)
        return reader.parquet(*(commit.folder for commit in commits))


class AppendTable(_StoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` has already been committed."""
        if not self.has(label):
            self._store(df.select(*self.columns), label)

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` by ``key`` and return the rows whose key is not yet in the table."""
        deduplicated_df = df.dropDuplicates(list(key))
        if self.is_new():
            return deduplicated_df
        existing_keys = KeySet.of(df, *key).pick(self.read().select(*key))
        return deduplicated_df.join(existing_keys, list(key), "left_anti")

    def read(self, with_label: bool = False) -> DataFrame:
        """Read all rows, optionally with their commit ``label``. Filtering on it prunes other commits' files."""
        label_columns = (
            [F.regexp_extract("commit", COMMIT_NAME_PATTERN, 2).alias("label")]
            if with_label
            else []
        )
        return self._scan(self._live_commits()).select(*self.columns, *label_columns)


class KeyedTable(_StoredTable):
    """A table with upsert semantics: each change replaces all rows for the keys it contains."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._stored_schema = f"{schema}, _present BOOLEAN"

    def upsert(
        self, df: DataFrame, label: str, touched: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for the keys in ``df``, unless ``label`` has already been committed.

        Keys in ``touched`` get tombstones, which delete their existing rows even if ``df`` has no replacement.
        """
        if self.has(label):
            return
        change = df.select(*self.columns, F.lit(True).alias("_present"))
        if touched is not None:
            change = change.unionByName(
                touched.select(*self.key), allowMissingColumns=True
            )
        self._store(change, label)

    def upsert_newer(self, df: DataFrame, version_col: str, label: str) -> None:
        """Upsert rows whose key is new or whose ``version_col`` exceeds the stored value. Expects one row per key."""
        if self.has(label):
            return
        if not self.is_new():
            stored_versions = self.read(KeySet.of(df, *self.key)).select(
                *self.key, F.col(version_col).alias("_stored")
            )
            df = df.join(stored_versions, self.key, "left").filter(
                F.isnull("_stored") | (F.col(version_col) > F.col("_stored"))
            )
        self.upsert(df, label)

    def insert_unknown(self, df: DataFrame) -> None:
        """Insert rows whose key has never been in the table. Skip the write if there are none."""
        new_rows = df.join(self.versions().select(*self.key), self.key, "left_anti")
        if not new_rows.isEmpty():
            self.upsert(new_rows, generate_unique_label("copy"))

    def read(self, among: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``among``, a key set over some or all key columns.

        The filter is applied at scan time, so the rest of the table is not shuffled.
        The oldest commit, usually the largest, is only anti-joined against the keys of later commits.
        """

        def scan_filtered(commits: Sequence[Commit]) -> DataFrame:
            return among.pick(self._scan(commits)) if among else self._scan(commits)

        commits = self._live_commits()
        df = scan_filtered(commits[:1])
        if len(commits) > 1:
            changes = scan_filtered(commits[1:])
            latest_changes = (
                self._without_replaced(changes) if len(commits) > 2 else changes
            )
            changed_keys = (
                changes.select(*self.key)
                if among
                else KeySet.of(changes, *self.key).keys
            )
            df = df.join(changed_keys, self.key, "left_anti").unionByName(
                latest_changes
            )
        return df.filter("_present").select(*self.columns)

    def read_change(self, label: str) -> DataFrame:
        """Read the rows written by the latest change, given its label, without scanning other commits."""
        matching_commits = [
            commit for commit in self._live_commits() if commit.label == label
        ]
        return self._scan(matching_commits).filter("_present").select(*self.columns)

    def versions(self) -> DataFrame:
        """Scan current and some superseded rows without deduplicating, to find candidate keys for ``read``."""
        return self._scan(self._live_commits()).filter("_present").select(*self.columns)

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        return filter_max_per_key(df, self.key, "commit")


def _get_compaction_level(commit: Commit) -> int:
    match = _MERGED_LABEL_PATTERN.fullmatch(commit.label)
    return int(match["level"]) if match else 0

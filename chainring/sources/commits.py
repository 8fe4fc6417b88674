"""Atomic commits for output directories.

Each write goes to a new subdirectory and is committed by creating an empty marker file. Readers never
see partial writes, an interrupted job leaves the previous state intact, and nothing is overwritten or
deleted. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainring.sources import files

# Commit names are <number>_<random id>_<label>. The random ID avoids collisions with aborted writes.
COMMIT_NAME_PATTERN = r"(\d+)_[0-9a-f]+_([\w.-]+)"


@dataclass(frozen=True)
class Commit:
    """A completed write with its sequence number, label and data directory."""

    number: int
    label: str
    folder: str


@dataclass(frozen=True)
class CommitLog:
    """The commit history of an output directory."""

    spark: SparkSession
    path: str

    def finished(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        matches = (
            re.fullmatch(COMMIT_NAME_PATTERN, name)
            for name in files.list_folder(self.spark, f"{self.path}/_commits")
        )
        return [
            Commit(int(match[1]), match[2], f"{self.path}/commit={match[0]}")
            for match in matches
            if match
        ]

    def latest(self, label: str | None = None) -> str | None:
        """Return the directory of the latest commit, optionally filtered by ``label``, or None if there is none."""
        commit_dirs = [
            commit.folder for commit in self.finished() if label in (None, commit.label)
        ]
        return commit_dirs[-1] if commit_dirs else None

    @contextmanager
    def write(self, label: str = "run") -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without an exception."""
        next_number = max((commit.number + 1 for commit in self.finished()), default=0)
        commit_name = f"{next_number:09d}_{uuid.uuid4().hex[:8]}_{label}"
        if not re.fullmatch(COMMIT_NAME_PATTERN, commit_name):
            raise ValueError(
                f"A commit label holds only letters, digits, dots and dashes, not {label!r}."
            )
        yield f"{self.path}/commit={commit_name}"
        files.write_bytes(self.spark, f"{self.path}/_commits/{commit_name}", b"")


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the latest commit directory under ``path``, or ``path`` itself if it has no commits."""
    return CommitLog(spark, path).latest() or path


def publish(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as the new Parquet snapshot at ``path`` and return a DataFrame that reads it back."""
    with CommitLog(df.sparkSession, path).write() as commit_dir:
        df.write.parquet(commit_dir)
    return df.sparkSession.read.schema(df.schema).parquet(commit_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest Parquet snapshot published at ``path``."""
    return spark.read.parquet(resolve_latest_path(spark, path))

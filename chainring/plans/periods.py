"""Date ranges and incremental load batches for job runs."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_START_DATE = "01/01/2025"
DEFAULT_RUN_DAY = "2025-06-30"
DEFAULT_LOAD_BORDERS = ("2025-03-01", "2025-05-01")


@dataclass(frozen=True)
class Season:
    """An inclusive date range from the start date to the run date."""

    start: dt.date
    run_day: dt.date

    @classmethod
    def parse(
        cls, start_date: str = DEFAULT_START_DATE, run_day: str = DEFAULT_RUN_DAY
    ) -> Season:
        """Parse a DD/MM/YYYY start date and a YYYY-MM-DD run date or ``today``. Raises ``ValueError`` if invalid."""
        season = cls(
            _parse_day(start_date, "%d/%m/%Y", "start date"), parse_run_day(run_day)
        )
        if season.start > season.run_day:
            raise ValueError(
                f"The start date {start_date} lies after the run day {run_day}."
            )
        return season

    def includes(self, date_col: Column, days_after: int = 0) -> Column:
        """Return whether a date falls within the season or up to ``days_after`` days past its end."""
        return date_col.between(
            self.start, self.run_day + dt.timedelta(days=days_after)
        )


def parse_run_day(text: str) -> dt.date:
    """Parse a YYYY-MM-DD date or ``today`` (UTC). Raises ``ValueError`` if invalid."""
    return (
        dt.datetime.now(dt.UTC).date()
        if text == "today"
        else _parse_day(text, "%Y-%m-%d", "run day")
    )


def midnight_after(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the end of ``day``, used to timestamp that day's nightly models."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.UTC)


class LoadBatch(NamedTuple):
    """A backlog batch, numbered from 1. ``own`` holds its rows and ``so_far`` also includes all earlier batches.

    The batch is recorded under ``label``, which contains a hash of its boundaries and of the keys and versions
    in ``so_far``. A batch is therefore reprocessed when its rows or those of an earlier batch change.
    """

    number: int
    label: str
    own: DataFrame
    so_far: DataFrame


def plan_load_batches(
    backlog: DataFrame,
    key_cols: Sequence[str],
    arrival_col: str,
    boundaries: Sequence[str],
) -> list[LoadBatch]:
    """Split a backlog by arrival time into batches before, between and after the given UTC dates or timestamps."""
    cutoffs = sorted(map(_parse_instant, boundaries))
    cumulative_filters = [
        *(F.col(arrival_col) < cutoff for cutoff in cutoffs),
        F.lit(True),
    ]
    batch_filters = [
        before_end & ~before_start
        for before_start, before_end in pairwise([F.lit(False), *cumulative_filters])
    ]
    row_hash = F.xxhash64(*key_cols, arrival_col).cast("decimal(38, 0)")
    checksums = backlog.agg(
        *(F.sum(F.when(before_end, row_hash)) for before_end in cumulative_filters)
    ).first()
    batches = []
    for number, (in_batch, before_end, checksum) in enumerate(
        zip(batch_filters, cumulative_filters, checksums, strict=True), start=1
    ):
        digest = hashlib.sha256(
            " ".join(map(str, [*cutoffs[:number], checksum])).encode()
        ).hexdigest()
        batches.append(
            LoadBatch(
                number,
                f"load-{number}-{digest[:16]}",
                backlog.filter(in_batch),
                backlog.filter(before_end),
            )
        )
    return batches


def _parse_instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _parse_day(text: str, date_format: str, field_name: str) -> dt.date:
    try:
        return dt.datetime.strptime(text, date_format).date()
    except (TypeError, ValueError):
        example = dt.date(2025, 1, 31).strftime(date_format)
        raise ValueError(
            f"The {field_name} must be a real date written like {example}, not {text!r}."
        ) from None

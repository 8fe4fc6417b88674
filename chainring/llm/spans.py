"""Column expressions that find and replace text spans in near-linear time in the text length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainring.functions.columns import alias_columns


def record(**fields: Column) -> Column:
    """Build a struct from the named fields."""
    return F.struct(*alias_columns(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the offset on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= offset, combine(acc[i - offset], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = F.length(F.bin(F.greatest(F.size(array) - 1, F.lit(0)))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def find_all(
    text: Column, pattern: Column, **length_funcs: Callable[[Column], Column]
) -> Column:
    """Find the leftmost, non-overlapping matches of a pattern, which must not match the empty string.

    Each match is a struct of its ``text`` and one end offset per named length function, measured from the
    start of the text. Length functions must be additive over concatenation, as ``F.length`` is.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_func: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda match, i: length_func(gaps[i]) + length_func(match)
                )
            )

        return let(
            record(
                **{
                    name: compute_end_offsets(length_func)
                    for name, length_func in length_funcs.items()
                }
            ),
            lambda ends: F.transform(
                matches,
                lambda match, i: record(
                    text=match, **{n: ends[n][i] for n in length_funcs}
                ),
            ),
        )

    def add_offsets_if_matched(matches: Column) -> Column:
        return F.when(F.size(matches) == 0, F.array()).otherwise(
            let(F.split(text, pattern), lambda gaps: add_offsets(matches, gaps))
        )

    return let(F.regexp_extract_all(text, pattern, 0), add_offsets_if_matched)


def replace_spans(text: Column, edits: Column) -> Column:
    """Replace each edit's bytes from ``byte_start`` to ``byte_end`` (exclusive) with its ``replacement``.

    Edits must be sorted by start offset. Overlapping edits are merged and use the first one's replacement.
    """

    def apply_edits(context: Column) -> Column:
        def get_previous_end(i: Column) -> Column:
            return F.coalesce(F.get(context.reach, i - 1), F.lit(0))

        def get_unchanged_text(end: Column, i: Column) -> Column:
            return F.substring(
                context.raw, get_previous_end(i) + 1, end - get_previous_end(i)
            ).cast("string")

        def build_segment(edit: Column, i: Column) -> Column:
            return F.when(
                edit.byte_start >= get_previous_end(i),
                F.concat(get_unchanged_text(edit.byte_start, i), edit.replacement),
            )

        return F.concat_ws(
            "",
            F.transform(context.edits, build_segment),
            get_unchanged_text(F.length(context.raw), F.size(context.edits)),
        )

    def build_context(bound_edits: Column) -> Column:
        return record(
            raw=text.cast("binary"),
            edits=bound_edits,
            reach=prefix_scan(bound_edits.byte_end, F.greatest),
        )

    return let(let(edits, build_context), apply_edits)

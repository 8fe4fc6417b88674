"""Convert JSON records to canonical chat turns, selecting a layout by schema fingerprint.

Instruction data comes as message lists, prompt-response pairs and other formats, often mixed in one table.
Each record's nested field paths are hashed, and the hash selects a declarative layout that maps fields to turns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import cycle
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from chainring.llm.corpus import sanitize_text
from chainring.llm.tasks import with_computed_columns

_TURNS_SCHEMA = "schema_fingerprint STRING, paths STRING, layout STRING, turns ARRAY<STRUCT<role STRING, text STRING>>"
_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class Turn:
    """Reads one turn by joining the values at ``paths`` with blank lines. Yields nothing if there are no values."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        if texts := _get_texts_at_paths(record, *self.paths):
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class Messages:
    """Reads one turn per object at ``path`` from its ``texts`` paths. Roles not in ``aliases`` are unchanged."""

    path: str
    role: str
    texts: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.path):
            role = "".join(_get_texts_at_paths(message, self.role))
            yield self.aliases.get(role, role), "".join(
                _get_texts_at_paths(message, *self.texts)
            )


@dataclass(frozen=True)
class AlternatingTurns:
    """Reads one turn per text at ``path``, alternating between the user and assistant roles, user first."""

    path: str

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        return zip(cycle(("user", "assistant")), _get_texts_at_paths(record, self.path))


@dataclass(frozen=True)
class Layout:
    """Maps fields to turns for records that have all ``required`` paths. ``[]`` in a path selects list elements."""

    name: str
    required: tuple[str, ...]
    sources: tuple[Turn | Messages | AlternatingTurns, ...]


_SYSTEM_TURN = Turn("system", ("system", "system_prompt"))
_CONTENT_MESSAGES = Messages("messages[]", "role", ("content", "content[].text"))


def _build_prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    """Build a layout for one prompt-response pair, preceded by an optional system prompt and chat history."""
    sources = (
        _SYSTEM_TURN,
        AlternatingTurns("history[][]"),
        Turn("user", tuple(prompt_paths)),
        Turn("assistant", (response_path,)),
    )
    return Layout(name, (prompt_paths[0], response_path), sources)


LAYOUTS = (
    Layout(
        "content_parts",
        ("messages[].role", "messages[].content[].text"),
        (_SYSTEM_TURN, _CONTENT_MESSAGES),
    ),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM_TURN, _CONTENT_MESSAGES),
    ),
    Layout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            Messages(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "contents",
        ("contents[].role", "contents[].parts[].text"),
        (
            Turn("system", ("system_instruction.parts[].text",)),
            Messages("contents[]", "role", ("parts[].text",), {"model": "assistant"}),
        ),
    ),
    Layout("dialog", ("dialog[]",), (_SYSTEM_TURN, AlternatingTurns("dialog[]"))),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("preference", ("prompt",), "chosen"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _build_prompt_response_layout("question_response", ("question",), "response"),
)


def extract_canonical_turns(
    records: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Add ``schema_fingerprint``, field ``paths``, ``layout`` and ``turns`` columns for each JSON record.

    Each fingerprint uses its ``pinned`` layout, falling back to the first layout whose required paths are
    present. Fingerprints ignore values, field order and list length, and treat null fields as missing.
    Unmatched records are kept with null ``layout`` and ``turns``. Null, empty or invalid JSON gives null in
    all four columns. No shuffle is required. Duplicate rows, empty tables and extra columns follow the
    package conventions.
    """
    layout_cache: dict[str, Layout | None] = dict(pinned or {})

    def convert_record(raw_json: bytes) -> tuple:
        try:
            record = json.loads(raw_json, parse_int=str, parse_float=str)
            paths = set(iter_field_paths(record))
        except (ValueError, RecursionError):
            return None, None, None, None
        paths_json = json.dumps(sorted(paths))
        fingerprint = xxh64_hexdigest(paths_json.encode())
        if fingerprint in layout_cache:
            layout = layout_cache[fingerprint]
        else:
            layout = next(
                (layout for layout in layouts if paths.issuperset(layout.required)),
                None,
            )
            if len(layout_cache) < _FINGERPRINT_CACHE_SIZE:
                layout_cache[fingerprint] = layout
        if layout is None:
            return fingerprint, paths_json, None, None
        return (
            fingerprint,
            paths_json,
            layout.name,
            [turn for source in layout.sources for turn in source.read(record)],
        )

    return with_computed_columns(
        records, [sanitize_text(column)], convert_record, _TURNS_SCHEMA
    )


def count_by_schema(converted: DataFrame) -> DataFrame:
    """Count records per schema fingerprint. A null ``layout`` marks a schema that still needs one."""
    return converted.groupBy("schema_fingerprint", "paths", "layout").agg(
        F.count("*").alias("n_records")
    )


def iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Yield the path of every non-null scalar in a parsed record, such as ``messages[].role``."""
    if isinstance(value, dict):
        for name, child in value.items():
            segment = name.replace(".", r"\.").replace("[", r"\[")
            yield from iter_field_paths(child, f"{path}.{segment}" if path else segment)
    elif isinstance(value, list):
        for child in value:
            yield from iter_field_paths(child, f"{path}[]")
    elif value is not None:
        yield path


def _get_values_at_path(record: Any, path: str) -> list:
    values = [record]
    for segment in path.replace("[]", ".[]").split("."):
        if segment == "[]":
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
        else:
            values = [value.get(segment) for value in values if isinstance(value, dict)]
    return [value for value in values if value is not None]


def _get_texts_at_paths(record: Any, *paths: str) -> list[str]:
    """Return the scalars at ``paths`` as strings. Unpaired surrogates, which JSON can encode, become ``?``."""
    scalars = (
        value
        for path in paths
        for value in _get_values_at_path(record, path)
        if not isinstance(value, dict | list)
    )
    return [
        (
            value.encode(errors="replace").decode()
            if isinstance(value, str)
            else json.dumps(value)
        )
        for value in scalars
    ]

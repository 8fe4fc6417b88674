"""Byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

Token ids are stored in the training format: one binary value per text, packed as little-endian uint32.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainring.llm.corpus import read_documents, sanitize_text
from chainring.llm.merges import MergeTransducer
from chainring.llm.tasks import with_computed_columns, with_batch_computed_columns
from chainring.sources import files

ID_BYTES = 4
DEFAULT_TOKENIZER = "word_bpe_49k.json"

_BLOCK_BYTES = 2**16
_MEMO_ENTRIES = 400_000
_MAX_CACHE_KEY_BYTES = 32
_BYTES_AT_A_TIME = 2**20
# This byte never occurs in valid UTF-8. A run starting with it represents the special token whose id follows.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map these bytes to themselves, and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE |= {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# Normalization and pre-tokenization steps for the two supported tokenizer types.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

_find_words = regex.compile(_WORD_PATTERN).findall
_find_non_latin = re.compile("[^\0-\u024f]").search
# A short run of lowercase Latin letters is already a single word and needs no preprocessing.
_LOWERCASE_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x250))
    if letter.isalpha() and letter == letter.lower()
)
_SHORT_WORD_PATTERN = f"^[{_LOWERCASE_LETTERS}]{{1,{_MAX_CACHE_KEY_BYTES}}}$"
# For both tokenizer types, it is safe to split between a visible ASCII character and the whitespace after it.
_WORD_BOUNDARY_RE = re.compile(rb"(?<=[!-~])(?=\s)")
_WHITESPACE_RE = re.compile(rb"\s")
# These bytes encode the characters up to U+027F, none of which is a combining character.
_NON_COMBINING_BYTES = bytes(range(0xCA))
# A period or comma after a letter always starts a new word.
_TRAILING_PUNCTUATION_RULES = [
    (re.compile(rb"\%b(?<=[a-z].)" % mark), b" " + mark) for mark in (b".", b",")
]


class _BoundedCache(dict):
    """A memoization cache for short keys. It is cleared when full to bound memory usage."""

    def __init__(self, function: Callable[[bytes], bytes]) -> None:
        self._function = function

    def __missing__(self, key: bytes) -> bytes:
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_BYTES:
            if len(self) >= _MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value

    def remember(self, keys: list[bytes], values: list[bytes]) -> None:
        if len(self) + len(keys) > _MEMO_ENTRIES:
            self.clear()
        self.update(zip(keys, values, strict=True))


class Utf8Decoder:
    """An incremental UTF-8 decoder that buffers up to 3 bytes of an incomplete character."""

    def __init__(self) -> None:
        self.pending = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        """Decode a chunk and return the completed characters, replacing invalid bytes with U+FFFD."""
        data = self.pending + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", last)
        self.pending = data[n_consumed:]
        return text


class Codec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON definition.

    That library is only used to normalize and pre-tokenize text outside the fast path. The transducer does all merges.
    """

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        self._drops_spaces = _get_preprocessing_steps(spec) == _LOWERCASE_WORD_STEPS
        self._has_decoder = spec["decoder"] is not None
        vocabulary = spec["model"]["vocab"]
        self._word_end = spec["model"]["end_of_word_suffix"] or ""
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._spellings = [""] * (max(*vocabulary.values(), *self._added.values()) + 1)
        for token, token_id in chain(
            vocabulary.items(), ((raw.decode(), n) for raw, n in self._added.items())
        ):
            self._spellings[token_id] = token

        characters = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._inner_symbols = [vocabulary[character] for character in characters]
        self._last_symbols = [
            vocabulary[character + self._word_end] for character in characters
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.transducer = MergeTransducer(rules, len(self._spellings))

        splitter_spec = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        self._known_runs = _BoundedCache(self._encode_run)
        self._ids_of_run = self._known_runs.__getitem__
        self._ids_of_word = _BoundedCache(self._encode_word).__getitem__

    def encode(self, text: bytes) -> Iterator[bytes]:
        """Encode UTF-8 text to token ids, one block at a time. Special token strings map to their ids.

        Blocks end at whitespace, so only a run with no whitespace must be processed in one piece.
        """
        split = bytes.split if self._drops_spaces else _WORD_BOUNDARY_RE.split
        return (
            b"".join(map(self._ids_of_run, split(block)))
            for block in self._blocks(text)
        )

    def encode_all(self, texts: Sequence[bytes]) -> list[list[bytes]]:
        """Return the output of ``encode`` for each text. Blocks are batched if the tokenizer drops whitespace."""
        if not self._drops_spaces:
            return [list(self.encode(text)) for text in texts]
        blocks = [list(self._blocks(text)) for text in texts]
        encoded_blocks = chain.from_iterable(
            map(self._encode_blocks, _batch_blocks(chain.from_iterable(blocks)))
        )
        return [
            list(islice(encoded_blocks, len(text_blocks))) for text_blocks in blocks
        ]

    def decode(self, blocks: Iterable[bytes], readable: bool = False) -> Iterator[str]:
        """Decode blocks of token ids into text chunks, keeping special tokens and skipping unknown ids.

        If the tokenizer defines no decoder, the output is the raw token strings separated by spaces.
        Set ``readable`` to convert them to plain text instead.
        """
        as_text = readable or self._has_decoder
        lookup = self._token_bytes if as_text else self._spaced_spellings
        decoder = Utf8Decoder()
        skip_bytes = 0 if as_text else 1
        for block in blocks:
            ids = np.frombuffer(block, "<u4")
            if data := b"".join(lookup[ids[ids < len(lookup)]].tolist()):
                yield decoder.feed(data[skip_bytes:])
                skip_bytes = 0
        yield decoder.feed(b"", last=True)

    def _blocks(self, text: bytes) -> Iterator[bytes]:
        start = 0
        for match in self._added_pattern.finditer(text):
            yield from self._blocks_between(text, start, match.start())
            yield b"%b%d" % (_SPECIAL_TOKEN_MARKER, self._added[match[0]])
            start = match.end()
        yield from self._blocks_between(text, start, len(text))

    def _blocks_between(self, text: bytes, start: int, end: int) -> Iterator[bytes]:
        boundary_re, normalize = (
            (_WHITESPACE_RE, _normalize_block)
            if self._drops_spaces
            else (_WORD_BOUNDARY_RE, bytes)
        )
        while start < end:
            boundary = boundary_re.search(text, start + _BLOCK_BYTES, end)
            block_end = boundary.start() if boundary else end
            yield normalize(text[start:block_end])
            start = block_end

    def _encode_blocks(self, blocks: list[bytes]) -> list[bytes]:
        """Encode each block, looking up each distinct run once and merging uncached words in a single batch."""
        block_runs = pc.ascii_split_whitespace(
            pa.array(blocks, pa.binary()).view(pa.string())
        )
        dict_array = block_runs.flatten().view(pa.binary()).dictionary_encode()
        runs = dict_array.dictionary
        ids = pa.array(
            list(map(self._known_runs.get, _to_bytes_list(runs))), pa.binary()
        )

        is_uncached_word = pc.and_(
            ids.is_null(),
            pc.match_substring_regex(runs.view(pa.string()), _SHORT_WORD_PATTERN),
        )
        words = _to_bytes_list(runs.filter(is_uncached_word))
        word_ids = self._encode_words(words)
        self._known_runs.remember(words, _to_bytes_list(word_ids))
        ids = pc.replace_with_mask(ids, is_uncached_word, word_ids)

        remaining_ids = [
            run and self._ids_of_run(run)
            for run in _to_bytes_list(runs.filter(ids.is_null()))
        ]
        ids = pc.replace_with_mask(
            ids, ids.is_null(), pa.array(remaining_ids, pa.binary())
        )
        return _to_bytes_list(
            pc.binary_join(
                pa.ListArray.from_arrays(
                    block_runs.offsets, ids.take(dict_array.indices)
                ),
                b"",
            )
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        lengths = np.fromiter(map(len, words), np.int64)
        word_bytes = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.array(self._inner_symbols, np.int32)[word_bytes]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = np.array(self._last_symbols)[word_bytes[last_indices]]
        tokens, counts = self.transducer.merge_all(symbols, lengths)
        buffers = np.append(0, np.cumsum(counts) * ID_BYTES).astype(
            np.int32
        ), tokens.astype("<u4")
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )

    def _encode_run(self, run: bytes) -> bytes:
        if run.startswith(_SPECIAL_TOKEN_MARKER):
            return _pack_ids([int(run[1:])])
        text = run.decode()
        # Fast path: Latin text is already in NFC, and its letters are stable across Unicode versions.
        if self._drops_spaces and (run.isascii() or not _find_non_latin(text)):
            text = text.lower()
            if text.isalpha():
                word = text.encode()
                return (
                    self._encode_word(word) if word == run else self._ids_of_word(word)
                )
            if text[-1] in ".,;:!?" and text[:-1].isalpha():
                return self._ids_of_run(run[:-1]) + self._ids_of_word(run[-1:])
            return b"".join(map(self._ids_of_word, map(str.encode, _find_words(text))))
        if self._splitter.normalizer:
            text = self._splitter.normalizer.normalize_str(text)
        words = self._splitter.pre_tokenizer.pre_tokenize_str(text)
        return b"".join(
            self._ids_of_word(bytes(map(_CHAR_TO_BYTE.get, word))) for word, _ in words
        )

    def _encode_word(self, word: bytes) -> bytes:
        inner = map(self._inner_symbols.__getitem__, word[:-1])
        last = self._last_symbols[word[-1]]
        if len(word) < self.transducer.buffer_size:
            # The entire word fits in the buffer, so all its tokens are final and streaming is unnecessary.
            return _pack_ids(self.transducer.merge([*inner, last]))
        return b"".join(map(_pack_ids, self.transducer.stream(chain(inner, [last]))))

    @cached_property
    def _spaced_spellings(self) -> np.ndarray:
        return np.array(
            [f" {token}".encode() if token else b"" for token in self._spellings],
            object,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        def token_to_bytes(token: str) -> bytes:
            stem = token.removesuffix(self._word_end)
            in_alphabet = all(character in _CHAR_TO_BYTE for character in stem)
            return (
                bytes(map(_CHAR_TO_BYTE.get, stem)) if in_alphabet else stem.encode()
            ) + b" " * (stem != token)

        return np.array([token_to_bytes(token) for token in self._spellings], object)


def encode_texts(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` without a shuffle. No truncation, padding or extra tokens are applied.

    The tokenizer defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``. Null or empty text produces no tokens.
    Null document ids, duplicate rows, empty input and other columns follow the package conventions.
    """
    definition = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode(texts: Sequence[bytes]) -> list[tuple[bytes, int]]:
        return [
            (ids, len(ids) // ID_BYTES)
            for ids in map(b"".join, _load_codec(definition.value).encode_all(texts))
        ]

    return with_batch_computed_columns(
        docs_df, [sanitize_text()], encode, "token_ids BINARY, n_tokens BIGINT"
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str | None = None, readable: bool = False
) -> DataFrame:
    """Add a ``decoded`` column by applying ``Codec.decode`` to ``token_ids``.

    Null or empty ids decode to an empty string. An incomplete trailing id is ignored.
    """
    definition = _broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode(ids: bytes) -> tuple[str]:
        complete_ids = memoryview(ids)[: len(ids) - len(ids) % ID_BYTES]
        blocks = (
            complete_ids[start : start + _BLOCK_BYTES]
            for start in range(0, len(complete_ids), _BLOCK_BYTES)
        )
        return ("".join(_load_codec(definition.value).decode(blocks, readable)),)

    return with_computed_columns(df, [F.col("token_ids")], decode, "decoded STRING")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add the columns of ``encode_texts`` and ``decode_ids`` in a single pass through the Python worker."""
    definition = _broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def round_trip(texts: Sequence[bytes]) -> list[tuple[bytes, int, str]]:
        codec = _load_codec(definition.value)
        return [
            (
                b"".join(blocks),
                sum(map(len, blocks)) // ID_BYTES,
                "".join(codec.decode(blocks)),
            )
            for blocks in codec.encode_all(texts)
        ]

    schema = "token_ids BINARY, n_tokens BIGINT, decoded STRING"
    return with_batch_computed_columns(docs_df, [sanitize_text()], round_trip, schema)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    return encode_and_decode(
        read_documents(spark, data_dir).select("doc_id", "text"), tokenizer_path
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[bytes]:
    """Validate and broadcast the tokenizer so executors need no local file. Its size is independent of the corpus."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = (
        files.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
    _get_preprocessing_steps(json.loads(definition))
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _load_codec(definition: bytes) -> Codec:
    return Codec(definition)


def _get_preprocessing_steps(spec: dict) -> list[dict]:
    """Return the normalization and pre-tokenization steps. Raise ``ValueError`` if the tokenizer is unsupported."""
    stages = filter(None, (spec["normalizer"], spec["pre_tokenizer"]))
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    model = spec["model"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    unsupported += [
        model["type"] != "BPE",
        spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
    ]
    if any(unsupported) or steps not in (_LOWERCASE_WORD_STEPS, _BYTE_LEVEL_STEPS):
        raise ValueError(
            "Only byte-level BPE tokenizers that split text as GPT-2 or CLIP do are supported."
        )
    return steps


def _normalize_block(block: bytes) -> bytes:
    """Normalize case and punctuation spacing to improve cache hits, for tokenizers that ignore case and whitespace."""
    if not block.translate(None, _NON_COMBINING_BYTES):
        block = block.lower()
        for pattern, replacement in _TRAILING_PUNCTUATION_RULES:
            block = pattern.sub(replacement, block)
    return block


def _batch_blocks(blocks: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for block in blocks:
        if batch_bytes >= _BYTES_AT_A_TIME:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(block)
        batch_bytes += len(block)
    yield batch


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    # Several times faster than ``to_pylist``.
    return values.to_numpy(zero_copy_only=False).tolist()


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)

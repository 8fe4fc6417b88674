"""Bin-pack documents into as few training sequences as possible, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.llm.bin_patterns import best_fit_decreasing, reduce_by_dominance
from chainring.llm.bpe import ID_BYTES, encode_texts
from chainring.llm.corpus import read_documents
from chainring.llm.scratch import stored
from chainring.operators.frames import create_small_df

CAPACITY = 2048
END_ID = 0
# Pieces of equal length are ranked in hash buckets. These set the approximate maximum size and the minimum count.
_PIECES_PER_BUCKET = 500_000
_MIN_BUCKETS = 64

_SLOTS_SCHEMA = """slot_length BIGINT, first_rank BIGINT, end_rank BIGINT, copies BIGINT, first_sequence BIGINT,
    first_offset BIGINT, fixed_by_dominance BOOLEAN"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, split those that are too long, and assign each piece to a sequence and offset.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, ``length``,
    ``ids_crc32``, ``token_ids`` (unless ``with_ids`` is false), a zero-based ``sequence_id``, its ``offset``
    in that sequence (pieces are contiguous), and whether the sequence was ``fixed_by_dominance``.

    Every document ends with ``END_ID``, so a null or empty text produces a single one-token piece. Duplicate
    rows are packed separately, and null ids are treated like any other id. Pieces of equal length are assigned
    in a deterministic order based only on their values. Other columns are dropped; empty input gives empty output.
    """
    pieces = split_into_pieces(docs, tokenizer_path, capacity)
    return assign_pieces_to_sequences(
        pieces if with_ids else pieces.drop("token_ids"), capacity
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Split each document's token ids plus ``END_ID`` into pieces of ``capacity`` tokens. The last may be shorter."""
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    terminated_ids = F.concat("token_ids", F.lit(END_ID.to_bytes(ID_BYTES, "little")))
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_path).select(
        "doc_id", terminated_ids.alias("ids")
    )
    byte_starts = F.sequence(F.lit(1), F.length("ids"), F.lit(capacity * ID_BYTES))
    pieces = F.transform(
        byte_starts, lambda start: F.substring("ids", start, capacity * ID_BYTES)
    )
    return encoded.select(
        "doc_id", F.posexplode(pieces).alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("token_ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``fixed_by_dominance`` to the output of ``split_into_pieces``.

    The whole corpus is a single bin-packing instance, solved on a histogram of piece lengths with at most
    ``capacity`` entries. Each piece is then joined to its slot by its rank among pieces of the same length.
    """
    pieces = stored(pieces, "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast for any corpus size: a few patterns per length, each with at most sqrt(2 * capacity) lengths.
    slots = F.broadcast(
        create_small_df(
            pieces.sparkSession, list(_plan_slots(histogram, capacity)), _SLOTS_SCHEMA
        )
    )
    ranked = _rank_within_length(
        pieces, max(sum(histogram.values()) // _PIECES_PER_BUCKET, _MIN_BUCKETS)
    )
    rank, length = F.col("rank"), F.col("length")
    in_slot = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    return ranked.join(slots, in_slot).select(
        *pieces.columns,
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("copies"))
        ).alias("sequence_id"),
        (F.col("first_offset") + rank_in_slot % F.col("copies") * length).alias(
            "offset"
        ),
        "fixed_by_dominance",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces.token_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence, offset and checksum."""
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, with_ids=False
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield one slot per run of each packing pattern, mapping a range of piece ranks to sequences and offsets."""
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram, capacity)
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pattern_index, pattern in enumerate(
        [*fixed_patterns, *best_fit_decreasing(remaining_counts, capacity)]
    ):
        offset = 0
        for length, copies in pattern.runs:
            yield {
                "slot_length": length,
                "first_rank": assigned_counts[length],
                "end_rank": assigned_counts[length] + copies * pattern.n_bins,
                "copies": copies,
                "first_sequence": sequence_id,
                "first_offset": offset,
                "fixed_by_dominance": pattern_index < len(fixed_patterns),
            }
            assigned_counts[length] += copies * pattern.n_bins
            offset += copies * length
        sequence_id += pattern.n_bins


def _rank_within_length(pieces: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of equal length, using hash buckets to avoid skew on common lengths."""
    key_columns = ("doc_id", "piece", "ids_crc32")
    bucketed = pieces.withColumn(
        "lane", F.pmod(F.xxhash64(*key_columns), F.lit(n_buckets))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy(*key_columns))
        - 1
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )

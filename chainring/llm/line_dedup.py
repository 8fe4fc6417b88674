"""Near-duplicate line removal using an exact set-similarity join. No Python code runs on the executors.

Each line is treated as a set of words. With words sorted globally by ascending frequency, two similar
lines must share a word in their prefixes. Only pairs that pass this prefix filter and the length,
positional and bitmap filters are compared (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008; Sandes et al., "Bitmap filter", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.functions.columns import sum_of
from chainring.llm.corpus import (
    document_key,
    normalize_whitespace,
    read_documents,
    sanitize_text,
    join_document_results,
)
from chainring.llm.scratch import stored
from chainring.llm.spans import let, record
from chainring.operators.joins import compute_salt, salted_join

# Words are counted in 2 ** RARITY_BITS hash buckets, so the rarity table is that many bytes for any corpus.
# Hash collisions overestimate word frequencies, which affects performance but not correctness.
RARITY_BITS = 20
# A word's rarity level is log2 of its count, scaled by this factor. It is stored in the token's high bits.
_LEVELS_PER_DOUBLING = 2
_LEVEL_SHIFT = 56
_BUCKETS_PER_PAGE = 16_384
# Each task emits one count per bucket regardless of input size, so coalesce partitions if no cores are left idle.
_PARTITIONS_PER_COUNT = 8

# Words that may reach this count are skewed keys: their postings are never shuffled into a single task.
CROWDED_COUNT = 8192
# Posting lists are joined in blocks of about this many lines.
BLOCK_LINES = 256
# Each pass scans this many times more of a posting list than the previous pass.
REACH_GROWTH = 16


@dataclass(frozen=True)
class _JaccardBounds:
    """Bounds derived from a Jaccard threshold, using whole numbers to avoid rounding errors at the boundary."""

    least: Fraction

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length: one more than the ``size * (1 - least)`` words a similar line can be missing."""
        scaled_max_missing = size.cast("long") * (
            self.least.denominator - self.least.numerator
        )
        return F.floor(scaled_max_missing / self.least.denominator).cast("int") + 1

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with the given overlap and sum of sizes meet the threshold."""
        numerator, denominator = self.least.as_integer_ratio()
        # Doubles represent these integers exactly and avoid integer overflow checks on every pair.
        return (
            overlap.cast("double") * (numerator + denominator)
            >= total_size.cast("double") * numerator
        )

    def possible(self) -> Column:
        """Check whether the postings ``own`` and ``other`` pass the bitmap, length and positional filters."""
        size = F.col("own.size").cast("double")
        other_size = F.col("other.size").cast("double")
        total_size = size + other_size
        # If this is the lines' first common word, all other common words come after it.
        max_overlap = F.least(
            size - F.col("own.position"), other_size - F.col("other.position")
        )
        # The bitmap filter prunes nearly every pair, so evaluate it first.
        return (
            self.reached((total_size - _bitmap_distance()) * 0.5, total_size)
            & self.reached(F.least(size, other_size), total_size)
            & self.reached(max_overlap, total_size)
        )

    def verified(self, line: Column, other_line: Column) -> Column:
        """Check whether the exact Jaccard similarity of two whitespace-normalized lines meets the threshold."""
        own, other = (
            F.array_remove(F.array_distinct(F.split(text, " ")), "")
            for text in (line, other_line)
        )
        return self.reached(
            F.size(F.array_intersect(own, other)), F.size(own) + F.size(other)
        )


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``threshold`` with any earlier line.

    Lines are split on ``\\n`` and ordered by document, then by line number. Words are split on ASCII
    whitespace and compared verbatim. The earlier line may be in the same document, and counts even if
    it is itself removed. Blank lines and null texts are preserved. ``text`` is replaced, and ``n_lines``
    (non-blank lines) and ``n_removed_lines`` are added. Null ids, duplicate rows, empty tables and other
    columns follow the package conventions: duplicate rows are not deduplicated against each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    jaccard = _JaccardBounds(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    # The word counts and sketches reuse the same shuffle of these sets, so the corpus is tokenized only once.
    word_sets = _drop_exact_duplicates(_build_word_sets(texts))
    lines = stored(
        _build_sketches(word_sets, _compute_rarity_levels(word_sets), jaccard), "lines"
    )
    postings = stored(_find_candidate_postings(lines, jaccard), "postings")
    duplicates = _find_near_duplicate_lines(
        postings, stored(_get_line_texts(postings, texts), "line-texts"), jaccard
    )
    # Repartition first: a document's lines span many tasks, so partial aggregation would only add a needless sort.
    retained = (
        lines.join(duplicates, "line", "left_anti")
        .select("place.*")
        .repartition("document")
    )
    return join_document_results(
        docs,
        retained.groupBy("document").agg(F.collect_list("number").alias("numbers")),
        _rebuild_text,
    )


def deduplicated_texts(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines in the corpus removed."""
    return dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), threshold
    )


def _compute_rarity_levels(word_sets: DataFrame) -> DataFrame:
    """Return a single row with the rarity level of every word bucket, using add-one counts over all sets."""
    spark = word_sets.sparkSession
    n_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_COUNT
    )
    words = word_sets.coalesce(
        max(n_tasks, spark.sparkContext.defaultParallelism)
    ).select(F.explode("hashes").alias("word"))
    observed_buckets = words.select(_word_bucket(F.col("word")))
    all_buckets = spark.range(2**RARITY_BITS)
    counts = (
        observed_buckets.union(all_buckets).toDF("bucket").groupBy("bucket").count()
    )
    entries = F.sort_array(
        F.collect_list(F.col("bucket") * 256 + _rarity_level(F.col("count")))
    )
    levels = F.transform(entries, lambda entry: (entry % 256).cast("tinyint")).alias(
        "levels"
    )
    page = F.floor(F.col("bucket") / _BUCKETS_PER_PAGE).alias("page")
    pages = counts.groupBy(page).agg(levels)
    return pages.agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("page", "levels"))).levels)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line, with its ``place`` (document, line number) and whitespace-normalized ``text``."""
    normalized = normalize_whitespace(F.col("text"))
    lines = texts.select(
        "document", F.posexplode(F.split(normalized, "\n")).alias("number", "text")
    )
    return lines.select(F.struct("document", "number").alias("place"), "text")


def _build_word_sets(texts: DataFrame) -> DataFrame:
    """Return the ``place`` and distinct word ``hashes`` of each non-blank line."""
    hashes = F.array_distinct(
        F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    )
    non_blank_lines = _explode_lines(texts).filter(F.ltrim("text") != "")
    return non_blank_lines.select(
        "place", F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes")
    )


def _drop_exact_duplicates(word_sets: DataFrame) -> DataFrame:
    """Keep the earliest line for each sequence of distinct words. Each task deduplicates before the shuffle."""
    keyed = word_sets.withColumns(
        {"set_hash": F.xxhash64("hashes"), "set_check": F.xxhash64(F.lit(1), "hashes")}
    )
    rank = F.row_number().over(
        Window.partitionBy("set_hash", "set_check").orderBy("place")
    )
    return (
        keyed.withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .select("place", "hashes")
    )


def _word_bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(2**RARITY_BITS - 1)


def _rarity_level(count: Column) -> Column:
    return F.floor(F.log2(count) * _LEVELS_PER_DOUBLING)


def _build_sketches(
    word_sets: DataFrame, levels: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the ``place``, size, bitmap, prefix and a compact line id for each word set."""

    def to_token(word_hash: Column) -> Column:
        level = F.coalesce(
            F.col("levels")[_word_bucket(word_hash)].cast("long"), F.lit(0)
        )
        return F.shiftleft(level, _LEVEL_SHIFT).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - _LEVEL_SHIFT)
        )

    def build_xor_bitmap(get_bit: Callable[[Column], Column]) -> Column:
        def toggle_bit(bits: Column, token: Column) -> Column:
            return bits.bitwiseXOR(
                F.call_function(
                    "shiftleft", get_bit(token), token.bitwiseAND(63).cast("int")
                )
            )

        return F.aggregate("tokens", F.lit(0).cast("long"), toggle_bit)

    # Higher-order functions cannot contain a subquery, so pass it as a column, which Catalyst then inlines.
    tokenized = word_sets.withColumn("levels", levels.scalar()).withColumn(
        "tokens", F.sort_array(F.transform("hashes", to_token))
    )
    sketches = tokenized.select(
        "place",
        F.size("tokens").alias("size"),
        build_xor_bitmap(lambda token: F.lit(1).cast("long")).alias("low_bits"),
        build_xor_bitmap(lambda token: F.shiftright(token, 6).bitwiseAND(1)).alias(
            "high_bits"
        ),
        F.slice("tokens", 1, jaccard.prefix_length(F.size("tokens"))).alias("prefix"),
    )
    low_bits = F.col("low_bits").bitwiseXOR(F.col("high_bits"))
    return sketches.withColumns(
        {"low_bits": low_bits, "line": F.monotonically_increasing_id()}
    )


def _find_candidate_postings(lines: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Return prefix postings that pass the filters against another line, plus all postings of skewed tokens.

    The semi join materializes no pairs and co-locates each token's postings, so the same task can add
    ``list_length``. It is null for skewed tokens.
    """
    # Keeping the stored column order gives both sides of the join the same plan, so they reuse one shuffle.
    postings = lines.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).drop("place", "prefix")
    is_skewed = F.shiftright("token", _LEVEL_SHIFT) >= _rarity_level(
        F.lit(CROWDED_COUNT)
    )
    rare = postings.filter(~is_skewed)
    shares_token = (F.col("own.token") == F.col("other.token")) & (
        F.col("own.line") != F.col("other.line")
    )
    matched = rare.alias("own").join(
        rare.alias("other"), shares_token & jaccard.possible(), "left_semi"
    )
    with_lengths = matched.withColumn(
        "list_length", F.count("*").over(Window.partitionBy("token"))
    )
    candidates = with_lengths.unionByName(
        postings.filter(is_skewed), allowMissingColumns=True
    )
    return candidates.join(lines.select("line", "place"), "line")


def _bitmap_distance() -> Column:
    """Return the Hamming distance of two bitmaps, a lower bound on the size of the sets' symmetric difference."""
    xor_halves = (
        F.col(f"own.{half}").bitwiseXOR(F.col(f"other.{half}"))
        for half in ("low_bits", "high_bits")
    )
    return sum_of(F.bit_count(half).cast("double") for half in xor_halves)


def _get_line_texts(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the whitespace-normalized text of each line that has a posting."""
    locations = postings.select("line", "place.*").distinct()
    lines_by_document = locations.groupBy("document").agg(
        F.collect_list(F.struct("line", "number")).alias("wanted")
    )
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda entry: record(line=entry.line, text=lines[entry.number])
        ),
    )
    line_texts = texts.join(lines_by_document, "document").select(
        F.inline(selected_lines)
    )
    return line_texts.withColumn("text", normalize_whitespace(F.col("text"))).distinct()


def _find_near_duplicate_lines(
    postings: DataFrame, line_texts: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Return the ids of lines that are near-duplicates of an earlier line.

    One match is enough to mark a duplicate, so clusters of near-duplicates need not be expanded into all
    pairs. Each line is first verified against its best candidate from a sample of its posting lists, and
    the sample grows with each pass. Only lines that remain unresolved are verified against all candidates.
    """
    skewed = postings.filter(F.isnull("list_length")).drop("list_length")
    list_lengths = skewed.groupBy("token").agg(F.count("*").alias("list_length"))
    skewed = salted_join(skewed, list_lengths, ["token"], compute_salt("line"))
    # A line gets the same random relative position in all its posting lists, so they yield the same few candidates.
    slot = F.floor(
        F.shiftrightunsigned(F.xxhash64("place"), 16) / 2.0**48 * F.col("list_length")
    )
    index = stored(
        postings.filter(F.isnotnull("list_length"))
        .unionByName(skewed)
        .withColumn("slot", slot),
        "index",
    )
    max_list_length = index.agg(F.max("list_length")).first()[0] or 0

    results = None
    probes = index
    remaining_index = index
    reach = REACH_GROWTH
    while results is None or reach < max_list_length:
        best_pairs = (
            _find_candidate_pairs(probes, remaining_index, reach, jaccard)
            .groupBy("line")
            .agg(F.min_by("other_line", "distance").alias("other_line"))
        )
        pass_results = _verify_pairs(best_pairs, line_texts, jaccard)
        results = pass_results if results is None else results.unionByName(pass_results)
        remaining_index = index.filter(F.col("list_length") > reach)
        probes = remaining_index.join(results.filter("similar"), "line", "left_anti")
        reach *= REACH_GROWTH

    unmatched = (
        results.groupBy("line")
        .agg(F.bool_or("similar").alias("similar"))
        .filter(~F.col("similar"))
    )
    probes = probes.join(unmatched, "line", "left_anti").unionByName(
        index.join(unmatched, "line", "left_semi")
    )
    remaining_pairs = (
        _find_candidate_pairs(probes, index, max_list_length, jaccard)
        .select("line", "other_line")
        .distinct()
    )
    return (
        results.unionByName(_verify_pairs(remaining_pairs, line_texts, jaccard))
        .filter("similar")
        .select("line")
        .distinct()
    )


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, reach: int, jaccard: _JaccardBounds
) -> DataFrame:
    """Pair each probe with the earlier lines in its posting list's first ``reach`` slots that pass the filters."""
    block_id = F.floor(F.col("slot") / BLOCK_LINES)
    last_block = F.floor((F.least("list_length", F.lit(reach)) - 1) / BLOCK_LINES)
    probe_blocks = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    )
    index_blocks = index.filter(F.col("slot") < reach).withColumn("block", block_id)
    if probes is index:
        # In a self-join every block has probes, so there is no need to look up which ones do.
        all_block_ids = F.explode(
            F.sequence(F.lit(0), F.floor((F.col("list_length") - 1) / BLOCK_LINES))
        )
        probe_blocks = probe_blocks.withColumn("visitors", block_id)
        index_blocks = index_blocks.withColumn("visitors", all_block_ids)
        pairs = probe_blocks.alias("own").join(
            index_blocks.alias("other"), ["token", "block", "visitors"]
        )
    else:
        pairs = salted_join(
            probe_blocks.alias("own"),
            index_blocks.alias("other"),
            ["token", "block"],
            block_id,
        )
    candidates = pairs.filter(
        jaccard.possible() & (F.col("other.place") < F.col("own.place"))
    )
    return candidates.select(
        "own.line",
        F.col("other.line").alias("other_line"),
        _bitmap_distance().alias("distance"),
    )


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, jaccard: _JaccardBounds
) -> DataFrame:
    """Check each pair's exact similarity and return its later ``line`` with a ``similar`` flag."""
    other_texts = line_texts.toDF("other_line", "other_text")
    pairs = salted_join(
        stored(pairs, "pairs"), other_texts, ["other_line"], compute_salt("line")
    )
    is_similar = jaccard.verified(F.col("text"), F.col("other_text"))
    return stored(
        pairs.join(line_texts, "line").select("line", is_similar.alias("similar")),
        "verdicts",
    )


def _rebuild_text(staying: Column) -> Column:
    """Rebuild a document's text from its blank lines and retained line ``numbers``, and add the line counts."""
    retained_numbers = F.coalesce(staying.numbers, F.array())

    def build_result(lines: Column, blank_numbers: Column) -> Column:
        text = F.array_join(
            F.transform(
                F.sort_array(F.concat(retained_numbers, blank_numbers)),
                lambda number: lines[number],
            ),
            "\n",
        )
        n_lines = (F.size(lines) - F.size(blank_numbers)).cast("long")
        counts = {
            "n_lines": n_lines,
            "n_removed_lines": n_lines - F.size(retained_numbers),
        }
        return record(text=F.when(F.isnotnull("text"), text), **counts)

    def rebuild_from_lines(lines: Column) -> Column:
        blank_numbers = F.array_compact(
            F.transform(lines, lambda line, number: F.when(~line.rlike(r"\S"), number))
        )
        return let(blank_numbers, lambda numbers: build_result(lines, numbers))

    return let(F.split(sanitize_text(), "\n"), rebuild_from_lines)

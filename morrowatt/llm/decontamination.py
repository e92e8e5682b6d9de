"""Benchmark contamination detection: size-partitioned MinHash containment search, followed by exact verification.

A short item inside a long document has a Jaccard similarity near zero, so fixed-length signatures would miss it.
Instead, a document's MinHash sketch grows with the document: it contains all shingle hashes up to an upper bound. Items
are partitioned by size, and each partition has its own sketch length, hash upper bound and minimum document size. These
are derived from the threshold so that there are no false negatives. Only Spark's built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from morrowatt.runtime import materialize

# The a-z range comes first because it is much cheaper to test than the Unicode category that also covers it.
WORD_PATTERN = r"[a-z\p{L}\p{M}\p{N}]+"
MIN_HASH_VALUE = -(1 << 63)
# Minimum number of an item's MinHash values that every match contains. Higher values give fewer false positive candidates.
GUARANTEED_SKETCH_HITS = 2
# The text hash distinguishes rows that share an id.
ROW_KEY = ("doc_id", "text_hash")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    broadcast_shingles: int = 2_000_000,
) -> DataFrame:
    """Find ``docs`` (``doc_id``, ``text``) that contain at least ``threshold`` of a benchmark item's shingles.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are lowercased runs of letters and digits. A benchmark
    with up to ``broadcast_shingles`` shingles has its hashes broadcast; a larger one uses a shuffle join, with the same
    result.

    Returns one row per match: ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``. The
    threshold is inclusive. Text that is null, empty or shorter than a shingle matches nothing, and long texts are not
    truncated. Rows that share a ``doc_id`` are searched separately and the best match per item is kept; rows with a null
    ``doc_id`` are dropped. Items are deduplicated, and items with a null id are still searched for. Other columns are
    ignored, and empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    items = materialize(
        _sketch_items(benchmark, shingle_words, threshold), "benchmark-items"
    )
    # Size bounds double from one partition to the next, so at most 32 rows are collected.
    partition_stats = (
        items.groupBy("size_bound")
        .agg(
            F.max(F.array_max("sketch")).alias("ceiling"),
            F.min("needed").alias("needed"),
            F.sum("size").alias("shingles"),
        )
        .collect()
    )
    should_broadcast = (
        sum(stats.shingles for stats in partition_stats) <= broadcast_shingles
    )
    maybe_broadcast = F.broadcast if should_broadcast else lambda df: df

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).filter(
        F.col("doc_id").isNotNull()
    )
    candidates = _find_candidates(
        docs, items, shingle_words, _hash_upper_bound(partition_stats), maybe_broadcast
    )
    return _verify_candidates(
        docs,
        items,
        materialize(candidates, "contamination-candidates"),
        shingle_words,
        maybe_broadcast,
    )


def _sketch_items(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's distinct shingles, the number required for a match, and a sketch of its smallest hashes.

    A match may be missing up to ``size - needed`` shingles, so the sketch length exceeds that number for the largest
    size in the partition.
    """

    def required_shingles(size_col: str) -> Column:
        return F.ceil(F.col(size_col) * F.lit(Decimal(str(threshold)))).cast("long")

    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    items = items.select(
        "item_id", F.xxhash64("item_id", "text").alias("item"), _words()
    )
    items = items.withColumn(
        "shingles",
        F.transform(_shingles(shingle_words), _shingle_to_text(shingle_words)),
    )
    items = items.withColumn(
        "hashes", F.array_distinct(F.transform(_shingles(shingle_words), _hash_shingle))
    )
    items = items.withColumn("shingles", F.array_distinct("shingles")).withColumn(
        "size", F.size("shingles")
    )
    items = items.filter(F.col("size") > 0).withColumn(
        "size_bound", F.pow(2, F.ceil(F.log2("size"))).cast("long")
    )
    sketch_length = (
        F.col("size_bound") - required_shingles("size_bound") + GUARANTEED_SKETCH_HITS
    ).cast("int")
    sketch = F.slice(F.sort_array("hashes"), 1, sketch_length)
    return items.withColumns(
        {"needed": required_shingles("size"), "sketch": sketch}
    ).drop("words", "hashes")


def _hash_upper_bound(partition_stats: list[Row]) -> Column:
    """Return the largest hash bound among the partitions whose items a document of ``doc_size`` shingles can contain.

    The result must be non-nullable: otherwise the optimizer pushes a null check down to the scan, which splits each
    text into words again for every size partition.
    """
    upper_bounds = [
        F.when(F.col("doc_size") >= stats.needed, F.lit(stats.ceiling))
        for stats in partition_stats
    ]
    return F.coalesce(
        F.array_max(F.array(*upper_bounds).cast("array<long>")), F.lit(MIN_HASH_VALUE)
    )


def _find_candidates(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    max_hash: Column,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the (document row, ``item``) pairs whose sketches share enough hashes to be a possible match."""
    min_hits = (F.size("sketch") - (F.col("size") - F.col("needed"))).alias(
        "least_hits"
    )
    inverted_index = items.select(
        "item", "needed", min_hits, F.explode("sketch").alias("hash")
    )
    tokenized_docs = docs.select(*ROW_KEY, _words()).withColumn(
        "doc_size", F.size("words") - shingle_words + 1
    )
    tokenized_docs = tokenized_docs.withColumn("ceiling", max_hash)
    shingles = tokenized_docs.select(
        *ROW_KEY,
        "doc_size",
        "ceiling",
        F.explode(_shingles(shingle_words)).alias("shingle"),
    )
    sketches = shingles.withColumn("hash", _hash_shingle(F.col("shingle"))).filter(
        F.col("hash") <= F.col("ceiling")
    )
    hits = sketches.join(maybe_broadcast(inverted_index), "hash").filter(
        F.col("doc_size") >= F.col("needed")
    )
    hits = hits.groupBy(*ROW_KEY, "item", "least_hits").count()
    return hits.filter(F.col("count") >= F.col("least_hits")).select(*ROW_KEY, "item")


def _verify_candidates(
    docs: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count each candidate pair's shared shingles by exact text comparison, and keep pairs that meet the threshold."""
    candidate_docs = docs.join(candidates, "doc_id", "left_semi").select(
        *ROW_KEY, _words()
    )
    doc_shingles = candidate_docs.select(
        *ROW_KEY, F.explode(_shingles(shingle_words)).alias("words")
    )
    doc_shingles = doc_shingles.select(
        *ROW_KEY, _shingle_to_text(shingle_words)(F.col("words")).alias("shingle")
    )
    benchmark_hashes = items.select(F.explode("shingles").alias("shingle")).select(
        F.xxhash64("shingle").alias("hash")
    )
    doc_shingles = doc_shingles.join(
        maybe_broadcast(benchmark_hashes),
        F.xxhash64("shingle") == F.col("hash"),
        "left_semi",
    ).distinct()
    item_shingles = candidates.join(items, "item").withColumn(
        "shingle", F.explode("shingles")
    )
    shared_shingles = item_shingles.join(
        doc_shingles, [*ROW_KEY, "shingle"], "left_semi"
    )
    matches = (
        shared_shingles.groupBy(*ROW_KEY, "item", "item_id", "size", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    best_matches = matches.groupBy("doc_id", "item", "item_id", "size").agg(
        F.max("count").alias("count")
    )
    return best_matches.select(
        "doc_id",
        "item_id",
        F.col("size").cast("long").alias("item_shingles"),
        F.col("count").alias("shared_shingles"),
        (F.col("count") / F.col("size")).alias("containment"),
    )


def _words() -> Column:
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words")


def _shingles(shingle_words: int) -> Column:
    """Return all n-grams of the ``words`` column as an array of structs."""
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    return F.arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(shingle_words))
    )


def _hash_shingle(shingle: Column) -> Column:
    return F.xxhash64(shingle)


def _shingle_to_text(shingle_words: int) -> Callable[[Column], Column]:
    return lambda shingle: F.concat_ws(
        " ", *(shingle[str(i)] for i in range(shingle_words))
    )

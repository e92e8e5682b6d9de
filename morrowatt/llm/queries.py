"""Queries that run the corpus operators on the tables in a data directory and return compact, reviewable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.llm.backoff import compute_backoff_scores
from morrowatt.llm.decontamination import find_contamination
from morrowatt.llm.neighbours import build_index, search_index
from morrowatt.llm.packing import chunk_documents, assign_pieces_to_sequences
from morrowatt.llm.quality import KnnClassifier
from morrowatt.llm.simhash import find_near_duplicates
from morrowatt.llm.substrings import remove_repeated_passages
from morrowatt.llm.suffix_array import remove_repeated_bytes
from morrowatt.llm.warc import read_records, resolve_revisits, write_archives
from morrowatt.runtime import create_scratch_dir

QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back, and return each page's record metadata."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/pages"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_records(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training so accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scores = KnnClassifier.fit(docs, labels.filter(~_is_held_out())).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model built from all other documents."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100; ``score`` is the distance."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents; return word counts and a hash of the remaining text."""
    result = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier; return byte and span counts and a hash of the remaining text."""
    result = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token training sequences and return each chunk's position."""
    return assign_pieces_to_sequences(
        chunk_documents(read_table(spark, data_dir, "documents"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1

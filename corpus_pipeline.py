"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All but the last preserve the input columns, regardless of their names. Every stage processes the full
text, drops rows with a null ``doc_id``, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from morrowatt.llm.decontamination import find_contamination
from morrowatt.llm.packing import chunk_documents, assign_pieces_to_sequences
from morrowatt.llm.quality import KnnClassifier
from morrowatt.llm.queries import QUALITY_THRESHOLD, read_table
from morrowatt.llm.simhash import find_near_duplicates
from morrowatt.llm.suffix_array import remove_repeated_bytes
from morrowatt.runtime import build_session, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a k-nearest-neighbours classifier scores as low quality.

    Documents are kept if the vote is tied or there are no labels. Null and empty texts get the majority label.
    If any row is rejected, all rows with the same id are dropped.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scores = KnnClassifier.fit(docs, labels).score(docs)
    return _exclude_rejected_docs(
        docs, scores.filter(F.col("score") < QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster. Among rows with the same id, the one whose text sorts last is kept.
    """
    clusters = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    deduped_docs = _exclude_rejected_docs(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1), "shared-ids"
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    ranked_duplicates = deduped_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row"), row_num.alias("copy")
    )
    unique_docs = deduped_docs.join(
        duplicate_ids, deduped_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return unique_docs.unionByName(
        ranked_duplicates.filter(F.col("copy") == 1).select("row.*")
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that already occurred earlier in the corpus, and update ``n_chars``.

    Removed ranges are extended to character boundaries, and a document is dropped if the removal leaves only
    whitespace. Null texts become empty strings. Of two identical rows, the second counts as a repeat of the first.
    """
    row = F.struct("*").withField("text", F.lit(""))
    result = remove_repeated_bytes(docs, whole_characters=True, carry=row)
    text = F.col("kept").cast("string")
    row = F.col("carried").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast("long"))
    return (
        result.filter((F.col("n_removed") == 0) | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, and all rows sharing their ids. Null and empty texts never match."""
    return _exclude_rejected_docs(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents and pack them into 1,024-token sequences. A null or empty text yields a single end token."""
    return assign_pieces_to_sequences(chunk_documents(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="a new folder for the placed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.out)


def _exclude_rejected_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Drop rows whose id is null or rejected.

    The rejected ids are materialized first so the planner knows their size and can broadcast a small set instead of
    shuffling the texts.
    """
    rejected_ids = materialize(rejected_docs.select("doc_id"), "rejected-documents")
    return docs.filter(F.col("doc_id").isNotNull()).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()

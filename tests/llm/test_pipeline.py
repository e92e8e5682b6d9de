"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.builders import at, create_df, rows
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, generate_text

ITEM = generate_text(900, 30)
PASSAGE = generate_text(901, 80)
CLEAN_DOCS = {number: generate_text(number, 300) for number in range(40)}
# Synthetic low-quality documents, created by corrupting generated text.
LOW_QUALITY_DOCS = {
    number: generate_text(number, 100).upper().replace(" ", "### ")
    for number in range(100, 130)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: generate_text(902, 3000),
    202: f"{generate_text(902, 3000)} edited",
    203: f"{generate_text(903, 200)}<{PASSAGE}>",
    204: f"{generate_text(904, 200)}({PASSAGE})",
    205: f"{generate_text(905, 200)} {ITEM} {generate_text(906, 200)}",
}
parametrize_stages = pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.STAGES]
)


def documents(spark, records):
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    return corpus(spark, records).withColumns(
        {**extra_columns, "seen.at": F.lit(at("2025-01-01"))}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        *((doc_id, 1) for doc_id in range(20)),
        *((doc_id, 0) for doc_id in range(100, 120)),
    ]
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    documents(
        spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_removes_only_targeted_content(spark, folder, tmp_path):
    docs_df, expected = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS,
    )
    changes = [
        dict.fromkeys(LOW_QUALITY_DOCS),
        {200: None, 202: None},
        {204: f"{generate_text(904, 200)}()"},
        {205: None},
    ]
    for (name, stage), change in zip(corpus_pipeline.STAGES, changes):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text for doc_id, text in (expected | change).items() if text
        }
        assert docs_df.dtypes == documents(spark, []).dtypes
        assert rows(docs_df) == rows(documents(spark, expected.items()))


def test_full_pipeline_packs_remaining_documents(spark, folder):
    packed_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, folder), "doc_id")
    }
    assert packed_ids == {*CLEAN_DOCS, 201, 203, 204}


@parametrize_stages
def test_stage_handles_empty_table(spark, folder, stage):
    assert rows(stage(spark, documents(spark, []), folder)) == []


@parametrize_stages
def test_stage_handles_edge_case_rows(spark, folder, stage):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS[:6]),
            (7, text),
            (7, text),
            (None, generate_text(2, 100)),
        ],
    )
    expected = {
        corpus_pipeline.drop_near_duplicates: [0, 3, 4, 5, 7],
        corpus_pipeline.cut_repeats: [0, 1, 2, 3, 4, 5, 7],
    }
    retained_ids = [
        doc_id for (doc_id,) in rows(stage(spark, docs_df, folder), "doc_id")
    ]
    assert retained_ids == expected.get(stage, [0, 1, 2, 3, 4, 5, 7, 7])

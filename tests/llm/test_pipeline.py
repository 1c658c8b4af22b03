"""Tests that each pipeline stage drops exactly the expected rows and handles an empty corpus."""

import pytest

import corpus_pipeline
from parcelscope.llm import queries
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import frame, rows

# A nonsense word used as a placeholder for an insult.
INSULT = "grumblefax"


def write_corpus(spark, data_dir, documents, labels, benchmark):
    tables = {
        "documents": frame(spark, "doc_id long, text string, lang string", documents),
        "labels": frame(spark, "doc_id long, toxic int", labels),
        "benchmark": frame(spark, "item_id long, text string", benchmark),
        "pages": frame(spark, "page_id long, url string, html string", []),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, library_tokenizer):
    clean_docs = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    clean_docs.append((120, generate_text("long", 20_000), None))
    toxic_docs = [
        (n, f"{generate_text(n, 30)} {INSULT}", "aa") for n in range(200, 230)
    ]
    question = generate_text("question", 20)
    expected_drops = {
        "language_id": [(300, None, "aa"), (301, "", None), (302, "12 34", "bb")],
        "toxicity": toxic_docs,
        "near_duplicates": [
            (400, clean_docs[0][1], "aa"),
            (401, f"{clean_docs[2][1]} ka", "aa"),
            clean_docs[4],
        ],
        "decontamination": [(500, f"{generate_text('around', 40)} {question}", "aa")],
    }
    labels = [(n, 0) for n, _, _ in clean_docs[:100]] + [
        (n, 1) for n, _, _ in toxic_docs[:20]
    ]
    documents = [
        *clean_docs,
        *(row for dropped_rows in expected_drops.values() for row in dropped_rows),
    ]
    data_dir = write_corpus(spark, tmp_path / "in", documents, labels, [(1, question)])

    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    for stage, dropped_rows in expected_drops.items():
        for row in dropped_rows:
            documents.remove(row)
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert (
            stage_df.schema
            == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        )
        assert sorted(rows(stage_df, "doc_id", "text", "lang")) == sorted(
            documents
        ), stage
    expected_tokens = (
        (n, library_tokenizer.encode(text).ids) for n, text, _ in clean_docs
    )
    assert sorted(rows(tokens_df)) == [
        (n, ids, len(ids), True) for n, ids in expected_tokens
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_corpus(spark, tmp_path, stage):
    data_dir = write_corpus(spark, tmp_path, [], [], [])
    assert (
        rows(
            stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
        )
        == []
    )


@pytest.mark.parametrize(
    "documents", [[], [(1, None, None)]], ids=["no rows", "only nulls"]
)
def test_queries_return_one_row_per_document_when_corpus_has_no_text(
    spark, tmp_path, documents
):
    data_dir = write_corpus(spark, tmp_path, documents, [(1, None)], [(None, None)])
    document_queries = (
        *(
            queries.near_duplicate_groups,
            queries.toxicity_scores,
            queries.document_languages,
        ),
        *(queries.token_length_histogram, queries.token_round_trip),
        queries.benchmark_contamination,
    )
    assert [len(rows(query(spark, data_dir))) for query in document_queries] == [
        len(documents)
    ] * 6
    assert rows(queries.page_texts(spark, data_dir)) == []
    assert rows(queries.archived_pages(spark, data_dir)) == []

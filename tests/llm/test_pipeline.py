"""Test the five-stage pipeline end to end, and every job on empty tables. The credential and junk are synthetic."""

import pytest

import corpus_pipeline
from minespark.llm import corpus, jobs
from tests.llm import samples

JOBS = [
    jobs.secret_findings,
    jobs.token_round_trip,
    jobs.toxicity_scores,
    jobs.license_findings,
    jobs.packed_pieces,
    jobs.embedding_components,
    jobs.archived_pages,
    jobs.quality_grades,
    jobs.quality_verdicts,
    jobs.similarity_classes,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: samples.prose(n, 100 + n) for n in range(200)} | {
        200: samples.prose(200, 30_000)
    }
    junk = {n: samples.junk(n, 100) for n in range(300, 360)}
    # These have the same text statistics as prose and can only be detected by their vocabulary.
    spam = {
        n: samples.prose(n, 150).translate(str.maketrans("aeiou", "yywwq"))
        for n in range(400, 460)
    }
    secret_text = samples.prose(500, 100) + " password=example123 end."
    duplicates = [
        (501, clean[1]),
        (502, samples.apply_random_edits(clean[199], 0, 2)),
        (3, clean[3]),
    ]
    rows = [
        *clean.items(),
        *junk.items(),
        *spam.items(),
        *duplicates,
        (500, secret_text),
        (503, None),
        (504, ""),
    ]
    docs_df = samples.documents(spark, rows)
    docs_df = docs_df.selectExpr(
        "*", "string(null) lang", "'web' source", "bigint(length(text)) n_chars"
    )
    docs_df = samples.with_conflicting_columns(
        docs_df, "findings key kept passes length offset ids"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    samples.write(
        tmp_path,
        "labels",
        [(n, int(n in clean), 0) for n in [*clean, *junk, *spam] if n % 2],
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    rules_ids, classifier_ids, dedup_ids, masked_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert rules_ids == sorted([*clean, *spam, 3, 500, 501, 502])
    assert classifier_ids == sorted([*clean, 3, 500, 501, 502])
    assert (
        dedup_ids
        == masked_ids
        == [*clean, 500]
        == sorted({row.doc_id for row in packed_df.collect()})
    )
    expected_texts = clean | {
        500: secret_text.replace("password=example123", "[SECRET]")
    }
    assert {
        (row.doc_id, row.text, row.n_chars, row.findings)
        for row in stage_dfs[-1].collect()
    } == {(doc_id, text, len(text), "own") for doc_id, text in expected_texts.items()}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    for table in corpus.TABLES:
        samples.write(tmp_path, table, [])
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS[:-1], ids=lambda job: job.__name__)
def test_preserves_row_count_for_all_null_rows(spark, tmp_path, job):
    for table in corpus.TABLES:
        samples.write(tmp_path, table, [(None,), (None,)])
    assert len(job(spark, str(tmp_path)).collect()) == 2

"""Test the built-in corpus jobs on the sample tables against reference SQL, plain Python and held-out labels."""

import hashlib
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketloom.llm import __main__ as command_line
from marketloom.llm import queries
from tests.builders import assert_same_rows, get_physical_plan
from tests.llm.corpora import assert_columns_match_sql
from tests.llm.test_secret_scan import scanned_plainly


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.url_verdicts, "url_rule_matches"),
        (queries.quality_verdicts, "word_and_line_counts"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    assert_columns_match_sql(job(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize(
    ("job", "truth", "guess", "fold", "least_recall"),
    [
        (queries.toxicity_scores, ("labels", "toxic"), "predicted", (5, 0), 0.85),
        (queries.quality_scores, ("labels", "quality"), "predicted", (4, 2), 0.97),
        (
            queries.language_predictions,
            ("documents", "lang"),
            "lang_pred",
            (3, 1),
            0.98,
        ),
    ],
)
def test_per_class_holdout_recall_meets_threshold(
    spark, large_dir, job, truth, guess, fold, least_recall
):
    rows = job(spark, large_dir).collect()
    labels = read_column_by_id(large_dir, *truth)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(large_dir, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    for label in set(labels.values()):
        predictions = [
            row[guess]
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= least_recall * len(predictions)


@pytest.mark.parametrize(
    "job",
    [queries.toxicity_scores, queries.quality_scores, queries.language_predictions],
)
def test_holdout_labels_do_not_affect_predictions(spark, sample_dir, tmp_path, job):
    baseline_df = job(spark, sample_dir)
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in baseline_df.collect() if row.held_out]
    )
    corrupted = {
        "documents": {"lang": F.lit("xx")},
        "labels": {name: 1 - F.col(name) for name in ("quality", "toxic")},
    }
    for table, overrides in corrupted.items():
        columns = {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
        queries.read_table(spark, sample_dir, table).withColumns(columns).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert_same_rows(job(spark, str(tmp_path)), baseline_df)


def test_quality_rules_keep_good_documents_and_drop_bad_ones(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = [
        row
        for row in queries.quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    is_correct = [row.kept == labels[row.doc_id] for row in rows if not row.base_failed]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_token_digests_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    encoded = {
        doc_id: processor.encode(text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = {
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    }
    assert set(queries.token_digests(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("job", "plainly", "added"),
    [
        (queries.secret_spans, scanned_plainly, lambda text: []),
    ],
)
def test_span_reports_match_python_reference(spark, sample_dir, job, plainly, added):
    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    texts = read_column_by_id(sample_dir, "documents", "text")
    report_df = job(spark, sample_dir)
    kinds = [name.removeprefix("n_") for name in report_df.columns[1:-2]]
    expected = set()
    for doc_id, text in texts.items():
        spans = plainly(text)
        counts = ([span[0] for span in spans].count(kind) for kind in kinds)
        expected.add(
            (
                doc_id,
                *counts,
                digest(format_spans(spans)),
                format_spans(spans + added(text)),
            )
        )
    assert set(report_df.collect()) == expected


def test_only_documents_containing_benchmark_text_are_contaminated(spark, sample_dir):
    texts, items = (
        {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in read_column_by_id(sample_dir, table, "text").items()
        }
        for table in ("documents", "benchmark")
    )
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    } == expected_ids
    assert expected_ids


@pytest.mark.parametrize(
    "job", [queries.token_digests, queries.benchmark_leaks, queries.secret_spans]
)
def test_scan_reads_two_columns_with_one_arrow_eval_and_no_shuffle(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_cli_writes_job_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["secret_spans", "--data", sample_dir, "--out", f"{tmp_path}/secrets"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/secrets"),
        queries.secret_spans(spark, sample_dir),
    )

"""Test the named queries against their reference SQL, and the corpus pipeline end to end."""

import pytest

import corpus_pipeline
from footfall.llm import queries
from footfall.llm.__main__ import main
from footfall.llm.frames import stored
from footfall.llm.tables import SCHEMAS
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.llm.test_simhash import fingerprint
from tests.support import assert_same_rows, collect_rows, run_sql, write_parquet


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_substrings, queries.REPEATED_SUBSTRINGS_SQL),
        (queries.quality_verdicts, queries.QUALITY_COUNTS_SQL),
        (queries.license_labels, queries.LICENSE_PHRASES_SQL),
    ],
    ids=["benchmark", "substrings", "quality", "licenses"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    expected = run_sql(sql, medium_dir)
    assert_same_rows(query(spark, medium_dir).select(*expected.column_names), expected)


def write_corpus_tables(data_dir, document_rows, benchmark_rows=()):
    write_parquet(data_dir / "documents.parquet", SCHEMAS["documents"], document_rows)
    write_parquet(data_dir / "benchmark.parquet", SCHEMAS["benchmark"], benchmark_rows)
    return str(data_dir)


def test_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [
        make_document_row(doc_id, random_text(doc_id, doc_id)) for doc_id in range(20)
    ]
    result_df = queries.near_duplicate_groups(
        spark, write_corpus_tables(tmp_path, rows)
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{fingerprint(text) % 2**64:016x}", doc_id, 1)
            for doc_id, text, *_ in rows
        ],
    )


def test_cli_writes_query_output_with_deleted_line_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("footfall.llm.__main__.build_session", lambda _: spark)
    data_dir = write_corpus_tables(
        tmp_path, [make_document_row(1, "a\nb\nc"), make_document_row(2, "x\na\nb\nc")]
    )
    main(["repeated_line_runs", data_dir, str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out" / "repeated_line_runs"))
    assert_same_rows(result_df, [(1, 3, 0, "a\nb\nc"), (2, 4, 3, "x")])


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = random_text(1, 300)
    footer = "Home\nAbout us\nContact"
    question = random_text(2, 12)
    rows = [
        make_document_row(1, original),
        make_document_row(2, "buy now " * 40),
        make_document_row(3, f"{random_text(3, 80)}\n{footer}"),
        make_document_row(4, f"{random_text(4, 80)}\n{footer}"),
        make_document_row(5, original.capitalize()),
        make_document_row(6, f"{random_text(6, 80)} {question}"),
    ]
    data_dir, docs = write_corpus_tables(tmp_path, [], [(1, question)]), documents(
        spark, [*rows, *edge_case_rows()]
    )
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs, data_dir))
        assert output_df.columns == docs.columns
        docs = output_df
        remaining_ids_by_stage.append(
            sorted(
                doc_id
                for doc_id, in collect_rows(
                    docs.select("doc_id").filter("doc_id BETWEEN 1 AND 6")
                )
            )
        )
    assert remaining_ids_by_stage == [
        [1, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 4, 6],
        [1, 3, 4],
    ]
    assert collect_rows(docs.filter("doc_id = 4").select("text", "n_chars")) == [
        (random_text(4, 80), len(random_text(4, 80)))
    ]
    first_chunks_df = corpus_pipeline.packing(spark, docs, data_dir).filter("start = 0")
    assert_same_rows(
        first_chunks_df.select("doc_id"), zip([-(2**63), 1, 3, 4, 905, 906, 907, 907])
    )


def test_pipeline_returns_no_chunks_for_empty_input(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_corpus_tables(tmp_path, []))
    assert chunks_df.isEmpty() and {"doc_id", "sequence_id", "token_ids"} <= set(
        chunks_df.columns
    )

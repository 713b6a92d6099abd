"""Tests for schema-based reads, lossless file round trips, ingestion and time partitioning."""

import json
import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from footfall.functions.times import from_epoch_seconds
from footfall.plans.ingest import events_time_layout
from footfall.sources.corpus import (
    as_corpus,
    english_stop_words,
    create_texts_df,
    load_corpus,
)
from footfall.sources.event_lines import FIELDS, ingest_lines, parse_lines
from footfall.sources.files import OutputFolder
from footfall.sources.tables import (
    MissingColumnsError,
    create_local_df,
    read_parquet_with_schema,
    read_table,
)
from footfall.sources.time_layout import describe_slices, store_by_time
from tests.awkward import LINES, EDGE_CASE_TEXTS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    make_event,
    read_part_files,
    collect_rows,
    table,
    write_parquet,
)


def special_character_texts() -> list[str | None]:
    """Return synthetic, deliberately garbled strings of characters that file formats treat specially."""
    rng = random.Random(4)
    alphabet = ",\"'\\ \t\r\n#\x00\x1a\x85\u2028\ufeffaé😀"
    random_texts = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3_000)
    )
    return [*EDGE_CASE_TEXTS, '""', "\\N", "x" * 100_000, *random_texts]


def test_read_with_schema_selects_and_requires_declared_columns(spark, tmp_path):
    path = write_parquet(
        tmp_path / "rows.parquet", "b string, extra int, a int", [("x", 0, 1)]
    )
    assert collect_rows(
        read_parquet_with_schema(spark, path, "a bigint, b string")
    ) == [(1, "x")]
    with pytest.raises(MissingColumnsError, match="lacks the columns c, d"):
        read_parquet_with_schema(spark, path, "a int, c int, d int")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_round_trip_preserves_special_characters(spark, tmp_path, file_format):
    rows = [(text, index, text) for index, text in enumerate(special_character_texts())]
    write = getattr(OutputFolder(str(tmp_path)), file_format)
    assert_same_rows(
        write(
            "texts", create_local_df(spark, rows, "first string, n int, last string")
        ),
        rows,
    )


def test_csv_has_header_and_plain_timestamp_format(spark, tmp_path):
    rows = [(datetime(2025, 3, 9, 2), "", None)]
    source_df = create_local_df(
        spark, rows, "hour timestamp_ntz, empty string, missing string"
    )
    assert collect_rows(OutputFolder(str(tmp_path)).csv("hours", source_df)) == rows
    assert (
        read_part_files(tmp_path / "hours", ".csv")
        == 'hour,empty,missing\n2025-03-09 02:00:00,"",\n'
    )


def test_json_preserves_microseconds_and_writes_non_finite_values_as_null(
    spark, tmp_path
):
    ts = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    source_df = create_local_df(
        spark, [(ts, x) for x in (0.1, NAN, -INF)], "ts timestamp_ntz, price double"
    )
    stored_df = OutputFolder(str(tmp_path)).json("prices", source_df)
    assert_same_rows(stored_df, [(ts, 0.1), (ts, None), (ts, None)])
    lines = read_part_files(tmp_path / "prices", ".json").splitlines()
    assert [json.loads(line)["price"] for line in lines] == [0.1, None, None]


def test_overwrite_replaces_only_the_target_output(spark, tmp_path):
    output = OutputFolder(str(tmp_path / "new" / "folder"))
    other_df = output.csv("other", spark.range(2))
    output.csv("numbers", spark.range(9))
    assert collect_rows(output.csv("numbers", spark.range(1))) == [(0,)]
    assert other_df.count() == 2


def test_overwrite_backs_up_previous_output_and_leaves_it_intact_on_failure(
    spark, tmp_path
):
    output = OutputFolder(str(tmp_path))
    output.parquet("numbers", spark.range(9))
    with pytest.raises(Exception, match="stopped"):
        output.parquet(
            "numbers",
            spark.range(1).select(raise_error("stopped").cast("int").alias("id")),
        )
    current_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert current_df.count() == 9
    assert collect_rows(output.parquet("numbers", current_df.filter("id = 4"))) == [
        (4,)
    ]
    (backup_dir,) = (tmp_path / "_earlier" / "numbers").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 9


def test_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    write_parquet(tmp_path / "numbers" / "mine.parquet", "id bigint", [(7,)])
    with pytest.raises(FileExistsError, match="left alone"):
        OutputFolder(str(tmp_path)).parquet("numbers", spark.range(1))
    assert (tmp_path / "numbers" / "mine.parquet").exists()


def test_failed_write_can_be_retried(spark, tmp_path):
    output = OutputFolder(str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        output.parquet(
            "numbers",
            spark.range(1).select(raise_error("stopped").cast("int").alias("id")),
        )
    assert output.parquet("numbers", spark.range(3)).count() == 3


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_load_corpus_supports_custom_column_names(spark, tmp_path, file_format):
    rows = [
        (None, "extra", doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    source_df = create_local_df(
        spark, rows, "stars string, note string, id bigint, body string"
    )
    getattr(OutputFolder(str(tmp_path)), file_format)("corpus", source_df)
    load_args = spark, str(tmp_path / "corpus"), file_format

    corpus_df = load_corpus(*load_args, key="id", text="body", label="stars")
    assert corpus_df.columns == ["doc_id", "text", "label"]
    assert_same_rows(
        corpus_df, [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    )
    assert load_corpus(*load_args, text="body", label="stars").columns == [
        "text",
        "label",
    ]
    with pytest.raises(MissingColumnsError, match="sentiment"):
        load_corpus(*load_args, text="body")


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_load_corpus_supports_string_keys_and_numeric_labels(
    spark, tmp_path, file_format
):
    source_df = create_local_df(
        spark, [("r-1", "fine", 5)], "id string, body string, text int"
    )
    source_df.write.save(str(tmp_path / "corpus"), file_format)
    load_args = spark, str(tmp_path / "corpus"), file_format
    corpus_df = load_corpus(
        *load_args,
        key="id",
        text="body",
        label="text",
        key_type="string",
        label_type="int",
    )
    assert corpus_df.first().asDict() == {"doc_id": "r-1", "text": "fine", "label": "5"}
    with pytest.raises(MissingColumnsError, match="review, sentiment"):
        load_corpus(*load_args)


def test_parquet_read_enforces_declared_types(spark, tmp_path):
    source_df = create_local_df(
        spark,
        [("7", "fine", "positive")],
        "review_id string, review string, sentiment string",
    )
    source_df.write.parquet(str(tmp_path / "corpus"))
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        load_corpus(spark, str(tmp_path / "corpus")).collect()


def test_as_corpus_ignores_missing_columns(spark):
    assert as_corpus(table(spark, "new_reviews", [])).columns == [
        "doc_id",
        "posted_at",
        "text",
    ]


def test_create_texts_df_and_default_stop_words(spark):
    assert collect_rows(create_texts_df(spark, ["a", None])) == [(0, "a"), (1, None)]
    assert {("the",), ("not",)} <= set(collect_rows(english_stop_words(spark)))


def test_parse_lines_assigns_first_matching_status(spark, awkward_dir):
    parsed_df = parse_lines(read_table(spark, awkward_dir, "event_lines"))
    assert_same_rows(parsed_df.select("raw_line", "status"), LINES)
    padded_line_df = parsed_df.filter("line_id = 1").select(*FIELDS)
    assert collect_rows(padded_line_df) == [
        (7, None, datetime(2025, 3, 9, 2, 30), "cart", "purchase", -1.5)
    ]


def test_ingest_quarantines_invalid_lines_and_rerun_overwrites_both_outputs(
    spark, awkward_dir, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    lines_df = read_table(spark, awkward_dir, "event_lines")
    invalid_rows = [
        (n, "export.csv", line, status)
        for n, (line, status) in enumerate(LINES)
        if status != "ok"
    ]
    first_run = ingest_lines(lines_df, str(tmp_path))
    assert_same_rows(first_run.quarantine, invalid_rows)
    assert first_run.events.count() == len(LINES) - len(invalid_rows)
    second_run = ingest_lines(lines_df.filter("line_id = 0"), str(tmp_path))
    assert (second_run.events.count(), second_run.quarantine.count()) == (1, 0)


def assert_balanced_periods(slices: list[tuple], timestamps: list) -> None:
    counts_by_ts = Counter(timestamps)
    null_count = counts_by_ts.pop(None, 0)
    assert [row for row in slices if row[0] == 0] == (
        [(0, null_count, None, None)] if null_count else []
    )
    periods = sorted(row for row in slices if row[0] > 0)
    assert [row[0] for row in periods] == list(range(1, len(periods) + 1))
    assert len(periods) >= 8
    assert sum(row[1] for row in periods) == counts_by_ts.total()
    assert all(earlier[3] < later[2] for earlier, later in zip(periods, periods[1:]))
    for _, row_count, first_ts, last_ts in periods:
        counts_in_period = [
            count for ts, count in counts_by_ts.items() if first_ts <= ts <= last_ts
        ]
        assert (
            row_count
            == sum(counts_in_period)
            <= 2 * counts_by_ts.total() / len(periods) + max(counts_in_period)
        )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_time_slices_are_balanced_and_do_not_overlap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    timestamps = [
        row[0]
        for row in collect_rows(read_table(spark, data_dir, "web_events").select("ts"))
    ]
    assert_balanced_periods(
        collect_rows(events_time_layout(spark, data_dir)), timestamps
    )


def test_slices_stay_balanced_and_files_sorted_under_timestamp_skew(spark, tmp_path):
    seconds = [*range(1_000), *[500] * 20_000, *[None] * 3_000]
    random.Random(6).shuffle(seconds)
    rows = [make_event(event_id, 1, second) for event_id, second in enumerate(seconds)]
    stored_df = store_by_time(
        table(spark, "web_events", rows).repartition(8), str(tmp_path)
    )

    assert_same_rows(stored_df.drop("slice_no"), rows)
    slices = collect_rows(describe_slices(stored_df))
    assert_balanced_periods(slices, [row[2] for row in rows])
    for slice_no, _, first_ts, last_ts in sorted(slices)[1:]:
        files = sorted(
            (tmp_path / "events_by_time" / f"slice_no={slice_no}").glob("part-*")
        )
        timestamps = [
            ts for path in files for ts in pq.read_table(path)["ts"].to_pylist()
        ]
        assert timestamps == sorted(timestamps)
        if first_ts <= timestamp_at(500) <= last_ts:
            assert len(files) > 1


def test_timestamps_after_year_9999_are_sliced_in_order_and_round_trip(spark, tmp_path):
    """Epoch milliseconds misread as seconds give timestamps tens of thousands of years in the future."""
    seconds = col("id") + when(col("id") % 2 == 0, 1_735_689_600).otherwise(
        1_735_689_600_000
    )
    events_df = spark.range(4_000).select(from_epoch_seconds(seconds).alias("ts"))
    slices_df = describe_slices(store_by_time(events_df, str(tmp_path), slices=8))
    assert [
        row.slice_no
        for row in slices_df.orderBy("first_ts").select("slice_no").collect()
    ] == [*range(1, 9)]
    assert slices_df.filter("row_count > 600").isEmpty()
    output = OutputFolder(str(tmp_path))
    assert events_df.exceptAll(output.json("as_json", events_df)).isEmpty()
    assert events_df.exceptAll(output.csv("as_csv", events_df)).isEmpty()

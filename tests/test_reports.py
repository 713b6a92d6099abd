"""End-to-end tests for the clickstream report, the dashboard job and the CLI."""

import json

import pytest

from footfall import cli
from footfall.jobs.clickstream_report import run_clickstream_report
from footfall.jobs.customer_dashboard import run_customer_dashboard
from footfall.jobs.partition_trial import run_partition_benchmark
from footfall.plans import dashboard, traffic
from footfall.sources.tables import MissingColumnsError, table_path
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_event,
    read_part_files,
    collect_rows,
    run_sql,
    table,
    write_parquet,
    write_tables,
)

EVENTS = [
    make_event(1, 1, 0, "home"),
    make_event(2, 1, 1_800, "product", "click"),
    make_event(3, 1, 3_601, "cart", "add_to_cart"),
    make_event(4, 1, 3_601, "checkout", "purchase", 1_220.0),
    make_event(5, 2, 100, "home"),
    make_event(6, 2, 700, "search", "bounce"),
    make_event(7, 3, 10_800, "checkout", "purchase", 5.5),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "tables", web_events=EVENTS)


@pytest.fixture
def command_line(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_report_writes_sorted_files_and_overwrites_on_rerun(spark, data_dir, tmp_path):
    output_dir = tmp_path / "not" / "yet"
    path = table_path(data_dir, "web_events")
    assert (
        run_clickstream_report(spark, path, str(output_dir), gap_minutes=31)
        .summary.first()
        .sessions
        == 3
    )
    report = run_clickstream_report(spark, path, str(output_dir))

    assert collect_rows(report.summary) == [
        (7, 3, 2, 2, 1.0, 1_225.5, 4, 1.75, 300.0, "checkout", 2, timestamp_at(0), 4)
    ]
    expected_files = {
        "events_count": "event,count purchase,2 view,2 add_to_cart,1 bounce,1 click,1".split(),
        "top_pages_unique_users": "page,u checkout,2 home,2 cart,1 product,1 search,1".split(),
        "hourly_events": [
            "hour,count",
            f"{timestamp_at(0)},4",
            f"{timestamp_at(3_600)},2",
            f"{timestamp_at(10_800)},1",
        ],
    }
    for name, lines in expected_files.items():
        assert read_part_files(output_dir / name, ".csv").splitlines() == lines


def test_report_raises_on_missing_columns_before_writing(spark, tmp_path):
    path = write_parquet(
        tmp_path / "events.parquet", "event_id bigint, page string", [(1, "home")]
    )
    with pytest.raises(MissingColumnsError, match="event, price, ts, user_id"):
        run_clickstream_report(spark, path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_report_matches_exact_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = traffic.clickstream_report(spark, input_dir).first().asDict()
    [exact] = run_sql(traffic.CLICKSTREAM_SUMMARY_SQL, input_dir).to_pylist()
    for name in ("users", "conversion", "top_page_users"):
        expected = exact.pop(name)
        assert actual[name] == (expected and pytest.approx(expected, rel=0.1))
    del exact["top_page"]
    assert_same_rows([[actual[name] for name in exact]], [exact.values()])


def test_summary_text_formats_metrics(spark, data_dir, empty_dir):
    def get_summary_texts(input_dir):
        return [
            text
            for *_, text in collect_rows(
                traffic.clickstream_summary_text(spark, input_dir)
            )
        ]

    expected_metrics = ["7", "3", "$1,225.50", "1.0000", "4", "1.75", "300.0"]
    assert get_summary_texts(data_dir) == [
        *expected_metrics,
        "checkout (2)",
        "2025-01-01 00:00:00 (4)",
    ]
    assert get_summary_texts(empty_dir) == [
        "0",
        "0",
        "$0.00",
        "n/a",
        "0",
        "n/a",
        "n/a",
        "n/a",
        "n/a",
    ]


@pytest.mark.parametrize(("partitions", "layouts"), [(1, [1, 1, 2]), (5, [2, 5, 10])])
def test_partition_benchmark_records_timing_for_each_layout(
    spark, tmp_path, partitions, layouts
):
    benchmark = run_partition_benchmark(
        table(spark, "web_events", EVENTS), str(tmp_path), partitions
    )
    timings = [
        json.loads(line)
        for line in read_part_files(
            tmp_path / "partition_timings", ".json"
        ).splitlines()
    ]
    assert [row["layout"] for row in timings] == ["half", "same", "twice"]
    assert [row["partitions"] for row in timings] == layouts
    assert all(row["seconds"] > 0 for row in timings)
    assert benchmark.counts.drop("layout").distinct().count() == 5


def test_dashboard_job_produces_all_tables(spark, awkward_dir, tmp_path):
    filters_path = table_path(awkward_dir, "region_filters")
    result = run_customer_dashboard(
        spark, table_path(awkward_dir, "shoppers"), filters_path, str(tmp_path)
    )
    assert_same_rows(result.menu, run_sql(dashboard.REGION_OPTIONS_SQL, awkward_dir))
    assert_same_rows(result.cards, run_sql(dashboard.KPI_CARDS_SQL, awkward_dir))
    assert_same_rows(
        result.points, run_sql(dashboard.SELECTION_SPEND_POINTS_SQL, awkward_dir)
    )
    with pytest.raises(MissingColumnsError, match="region"):
        run_customer_dashboard(
            spark, table_path(awkward_dir, "prospects"), filters_path, str(tmp_path)
        )


def test_report_and_benchmark_commands_run_on_generated_clickstream(
    command_line, tmp_path
):
    command_line(
        "generate",
        tmp_path,
        "--kind",
        "modular_clickstream",
        "--rows",
        7_000,
        "--seed",
        1,
    )
    events_path = tmp_path / "modular_clickstream"
    stdout = command_line(
        "clickstream-report", events_path, tmp_path / "report", "--exact"
    )
    assert (
        "0.2500" in stdout
        and "blog (1,000)" in stdout
        and "2025-01-01 00:00:00 (3,600)" in stdout
    )
    assert "twice" in command_line(
        "partition-trial", events_path, tmp_path / "report", "--partitions", 2
    )


@pytest.mark.parametrize(
    ("command", "inputs", "options", "shown"),
    [
        (
            "customer-dashboard",
            ["shoppers", "region_filters"],
            ["--bins", 5],
            "spend_text",
        ),
        (
            "purchase-models",
            ["prospects"],
            ["--test-share", 0.8, "--trees", 5],
            "random_forest",
        ),
        ("targeting", ["prospects"], [], "lift"),
        (
            "sentiment-tuning",
            ["film_reviews"],
            ["--folds", 2, "--inverse-strengths", 3],
            "true",
        ),
        (
            "sentiment-report",
            ["film_reviews"],
            ["--classes", "mixed", "positive"],
            "mixed",
        ),
        ("ingest", ["event_lines"], [], "bad_price"),
    ],
)
def test_each_command_runs_its_job(
    command_line, awkward_dir, tmp_path, command, inputs, options, shown
):
    paths = [table_path(awkward_dir, name) for name in inputs]
    assert shown in command_line(command, *paths, tmp_path, *options)


def test_stream_command_processes_input_directory(command_line, data_dir, tmp_path):
    assert "checkout" in command_line(
        "stream", data_dir, tmp_path / "job", "--job", "page_reach"
    )


def test_query_command_writes_named_query_result(
    spark, command_line, data_dir, tmp_path
):
    command_line("query", data_dir, tmp_path, "--name", "traffic.daily_peaks")
    actual = spark.read.parquet(str(tmp_path / "daily_peaks"))
    assert_same_rows(actual, run_sql(traffic.DAILY_PEAKS_SQL, data_dir))
    with pytest.raises(SystemExit):
        command_line("query", data_dir, tmp_path, "--name", "traffic.nothing")

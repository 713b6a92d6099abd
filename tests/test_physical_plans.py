"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.operators.logistic import Coefficients
from footfall.operators.per_user import apply_per_user
from footfall.operators.sessions import sessionize
from footfall.operators.text_classifier import TextClassifier
from footfall.operators.tfidf import Vocabulary
from footfall.plans import dashboard, ingest, purchase, sessions, synthetic, traffic
from footfall.sources.corpus import as_corpus
from footfall.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan

MAX_SHUFFLES = {
    ingest.beacon_decode: 0,
    ingest.event_feeds_union: 0,
    ingest.event_category_codes: 0,
    dashboard.spend_by_age_sample: 0,
    dashboard.selection_spend_points: 0,
    purchase.prospect_preview: 0,
    purchase.prospect_split: 0,
    synthetic.source_clickstream_weighted: 0,
    traffic.daily_conversion_approx: 1,
    sessions.event_gaps: 1,
    traffic.daily_conversion: 2,
    sessions.session_table: 2,
    sessions.user_activity_features: 2,
    sessions.entry_page_conversion: 3,
    sessions.session_funnel: 3,
}


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_plans_avoid_python_udfs_cross_joins_and_extra_shuffles(
    spark, medium_dir, query
):
    plan = physical_plan(query(spark, medium_dir))
    assert not re.search("Python|Cartesian|NestedLoop|Expand", plan)
    assert len(re.findall(r"\bExchange ", plan)) <= MAX_SHUFFLES[query]


def test_exact_summary_prunes_columns_and_has_no_joins(spark, small_dir):
    plan = physical_plan(traffic.clickstream_summary_exact(spark, small_dir))
    assert "Join" not in plan and "Cartesian" not in plan
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(schema.count(":") for schema in read_schemas) == [1, 2, 4]


def test_all_session_gaps_share_one_scan_and_one_shuffle_by_user(spark, small_dir):
    plan = physical_plan(sessions.session_stats_by_gap(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"hashpartitioning\(user_id#\d+L, \d+\)", plan)) == 1


def test_session_join_distributes_skewed_time_bucket_across_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(0, 400_000, 1, 64).selectExpr(
        "if(id % 2 = 0, 17, id) AS user_id",
        "timestamp_ntz'2025-01-02 00:00:00' - id % 2 * INTERVAL 1 DAY AS ts",
    )
    sessionized_df = sessionize(skewed_df)
    partition_counts = sessionized_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 60_000
    assert_same_rows(
        sessionized_df.groupBy("session_id").count(), [(1, 200_000), (2, 200_000)]
    )


def test_apply_per_user_uses_one_shuffle_and_one_sort(spark, small_dir):
    events = read_table(spark, small_dir, "web_events")
    plan = physical_plan(
        apply_per_user(events, lambda history: history[["page"]], "page string")
    )
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_region_filter_is_pushed_down(spark, small_dir):
    plan = physical_plan(dashboard.spend_by_age_points(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*In\(region, \[North,West\]\)", plan)


@pytest.mark.parametrize(
    ("classes", "regressions", "python_steps"), [(2, 1, 0), (3, 3, 1), (300, 300, 1)]
)
def test_texts_are_tokenised_once_and_scored_without_a_shuffle(
    spark, small_dir, classes, regressions, python_steps
):
    vocabulary = Vocabulary(["bad", "good"], [1, 1], [1, 1], 2)
    labels = list(map(str, range(classes)))
    model = TextClassifier(
        vocabulary, labels, [Coefficients([1.0, -1.0], 0.0)] * regressions, {}
    )
    predictions = model.predict(as_corpus(read_table(spark, small_dir, "film_reviews")))
    plan = physical_plan(predictions.filter("prediction = '0' AND probability > 0.6"))
    assert plan.count("regexp_extract_all") == 1
    assert (plan.count("EvalPython"), plan.count("Exchange")) == (python_steps, 0)


def count_scanned_rows(spark, action) -> int:
    """Count the ``web_events`` rows scanned by all jobs that an action triggers, including eager ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    baseline_id = get_last_execution_id()
    action()
    exec_ids = (
        i
        for i in range(baseline_id + 1, get_last_execution_id() + 1)
        if status_store.execution(i).isDefined()
    )
    plan_graphs = "".join(
        status_store.planGraph(i).makeDotFile(status_store.executionMetrics(i))
        for i in exec_ids
    )
    row_counts = re.findall(
        r"<b>Scan parquet.*number of output rows: ([\d,]+).*web_events", plan_graphs
    )
    return sum(int(count.replace(",", "")) for count in row_counts)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (sessions.sessionize_events, 2),
        (sessions.event_gaps, 2),
        (sessions.page_transitions, 2),
        (sessions.per_user_apply, 2),
        (sessions.page_revenue_attribution, 1),
        (traffic.clickstream_report, 2),
        (traffic.clickstream_summary_exact, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_query_scans_events_expected_number_of_times(spark, medium_dir, query, scans):
    event_count = read_table(spark, medium_dir, "web_events").count()
    assert (
        count_scanned_rows(spark, lambda: query(spark, medium_dir).toArrow())
        == scans * event_count
    )

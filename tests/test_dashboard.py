"""Tests for dashboard region filters, histogram binning and sampling."""

import math

import pytest

from footfall.operators import dashboard
from footfall.plans.dashboard import spend_by_age_sample
from footfall.sources.tables import create_local_df, read_table
from tests.support import INF, NAN, assert_same_rows, collect_rows, table

CUSTOMERS = [
    (1, 30, 20_000.0, 3, 1, "North", 2_469.0),
    (2, 40, 50_000.0, 9, 0, "North", 0.0),
    (3, 50, 80_000.0, 1, None, "West", -3.0),
    (4, None, NAN, 1, 1, None, NAN),
]


@pytest.fixture
def customers(spark):
    return table(spark, "shoppers", CUSTOMERS)


@pytest.mark.parametrize(
    ("regions", "ids"),
    [
        (None, [1, 2, 3, 4]),
        ([], [1, 2, 3, 4]),
        (["West", "West", None], [3]),
        (["north"], []),
        ([None], []),
    ],
)
def test_single_region_filter_matches_filter_table(spark, customers, regions, ids):
    filtered_df = dashboard.filter_by_regions(customers, regions)
    assert sorted(row[0] for row in collect_rows(filtered_df)) == ids
    selections = dashboard.Selections(
        customers, table(spark, "region_filters", [(1, regions)])
    )
    assert_same_rows(
        selections.key_figures().drop("filter_id"), dashboard.key_figures(filtered_df)
    )


def test_kpis_are_formatted_for_display(spark, customers):
    filters_df = table(
        spark, "region_filters", [(1, ["North"]), (2, ["West"]), (3, ["Moon"])]
    )
    assert_same_rows(
        dashboard.with_display_text(
            dashboard.Selections(customers, filters_df).key_figures()
        ),
        [
            (1, 2, 50.0, 1234.5, "2", "50.0%", "$1,234.50"),
            (2, 1, None, -3.0, "1", None, "$-3.00"),
            (3, 0, None, None, "0", None, None),
        ],
    )


def test_histogram_bins_are_computed_per_filter(spark, customers):
    filters_df = table(
        spark, "region_filters", [(1, None), (2, ["North"]), (3, ["West"])]
    )
    histograms_df = dashboard.Selections(customers, filters_df).income_histograms()
    assert_same_rows(
        histograms_df.groupBy("filter_id").count(), [(1, 30), (2, 30), (3, 1)]
    )
    north_histogram_df = dashboard.histogram(
        dashboard.filter_by_regions(customers, ["North"])
    )
    assert_same_rows(
        histograms_df.filter("filter_id = 2").drop("filter_id"), north_histogram_df
    )
    assert_same_rows(
        histograms_df.filter("customers > 0").drop("lower_edge", "upper_edge"),
        [(1, 1, 1), (1, 16, 1), (1, 30, 1), (2, 1, 1), (2, 30, 1), (3, 1, 1)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 3, 9, INF, None], [(1, 0.0, 3.0, 1), (2, 3.0, 6.0, 1), (3, 6.0, 9.0, 1)]),
        ([-3, 6], [(1, -3.0, 0.0, 1), (2, 0.0, 3.0, 0), (3, 3.0, 6.0, 1)]),
        ([4, 4], [(1, 4.0, 4.0, 2)]),
        ([NAN, None], []),
    ],
    ids=["edges", "an empty bin", "one value", "no values"],
)
def test_histogram(spark, values, expected):
    assert_same_rows(
        dashboard.histogram(create_local_df(spark, zip(values), "x double"), "x", 3),
        expected,
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sample_is_uniform_and_depends_only_on_seed_and_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points_df = dashboard.spend_points(read_table(spark, data_dir, "shoppers"))
    population = sorted(collect_rows(points_df))
    sample = set(collect_rows(spend_by_age_sample(spark, data_dir)))
    assert sample <= set(population)
    quartile_size = len(population) // 4
    for group in [
        population,
        population[:quartile_size],
        population[-quartile_size:],
        [row for row in population if row[3]],
    ]:
        assert abs(
            len(sample.intersection(group)) - len(group) / 10
        ) <= 1.5 * math.sqrt(len(group))

    under_40_df = points_df.filter("age < 40").repartition(5)
    assert set(collect_rows(dashboard.sample_points(under_40_df, 0.1))) == {
        row for row in sample if row[1] < 40
    }
    assert set(collect_rows(dashboard.sample_points(points_df, 0.1, seed=1))) != sample

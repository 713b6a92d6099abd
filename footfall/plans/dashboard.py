"""Queries for the customer dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.customer_dashboard import run_customer_dashboard
from footfall.operators import dashboard
from footfall.runtime.workspace import new_scratch_path
from footfall.sources.tables import read_table, table_path

KEY_FIGURES_SQL = """count(customer_id) AS customers, 100 * avg(purchase) AS purchase_pct,
       avg(spend) FILTER (isfinite(spend)) AS avg_spend"""

SELECTED_CUSTOMERS_SQL = f"""
WITH selected AS (
    SELECT filter_id, shoppers.* FROM region_filters
    LEFT JOIN shoppers ON coalesce(len(regions), 0) = 0 OR list_contains(regions, region)
), figures AS (
    SELECT filter_id, {KEY_FIGURES_SQL} FROM selected GROUP BY filter_id
)"""


def _load_selections(spark: SparkSession, data_dir: str) -> dashboard.Selections:
    customers_df = read_table(spark, data_dir, "shoppers")
    return dashboard.Selections(
        customers_df, read_table(spark, data_dir, "region_filters")
    )


def customer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and return the KPIs, purchase rates and histogram for each region filter."""
    input_paths = table_path(data_dir, "shoppers"), table_path(
        data_dir, "region_filters"
    )
    return run_customer_dashboard(
        spark, *input_paths, new_scratch_path(spark, "dashboard")
    ).panels


DASHBOARD_PANELS_SQL = f"""{SELECTED_CUSTOMERS_SQL}, binned AS (
    SELECT filter_id, min(income) OVER selection AS lo, max(income) OVER selection AS hi,
           if(lo = hi, 1, least(30, floor(30 * (income - lo) / (hi - lo)) + 1))::INT AS bin
    FROM selected WHERE isfinite(income) WINDOW selection AS (PARTITION BY filter_id)
)
SELECT filter_id, 'kpi' AS panel, unnest(['customers', 'purchase_pct', 'avg_spend']) AS item,
       unnest([customers, purchase_pct, avg_spend]) AS amount
FROM figures
UNION ALL
SELECT filter_id, 'region_rate', region, avg(purchase) FROM selected
WHERE region IS NOT NULL GROUP BY ALL
UNION ALL
SELECT filter_id, 'income', bin::VARCHAR, count(*) FROM binned GROUP BY ALL
"""


def customer_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, purchase rate and mean spend per region filter, as numbers and display text."""
    return dashboard.with_display_text(_load_selections(spark, data_dir).key_figures())


KPI_CARDS_SQL = f"""{SELECTED_CUSTOMERS_SQL}
SELECT *, format('{{:,}}', customers) AS customers_text,
       format('{{:.1f}}%', purchase_pct) AS purchase_text,
       format('${{:,.2f}}', avg_spend) AS spend_text
FROM figures
"""


def selection_income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income histogram for each region filter, with bin edges and empty bins for plotting."""
    return _load_selections(spark, data_dir).income_histograms()


SELECTION_HISTOGRAMS_SQL = f"""{SELECTED_CUSTOMERS_SQL}, bins AS (
    SELECT *, unnest(range(1, if(lo = hi, 2, 31)))::INT AS bin
    FROM (SELECT filter_id, min(income) AS lo, max(income) AS hi FROM selected WHERE isfinite(income) GROUP BY ALL)
)
SELECT filter_id, bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge, lo + bin * (hi - lo) / 30 AS upper_edge,
       count(*) FILTER (lo = hi OR least(30, floor(30 * (income - lo) / (hi - lo)) + 1) = bin) AS customers
FROM bins JOIN selected USING (filter_id) WHERE isfinite(income) GROUP BY filter_id, bin, lo, hi
"""


def selection_spend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend-by-age scatter plot points for each stored region filter."""
    return _load_selections(spark, data_dir).spend_points()


SELECTION_SPEND_POINTS_SQL = f"""{SELECTED_CUSTOMERS_SQL}
SELECT filter_id, customer_id, age, spend, purchase FROM selected
WHERE age IS NOT NULL AND isfinite(spend)
"""


def region_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the region menu."""
    return dashboard.list_regions(read_table(spark, data_dir, "shoppers"))


REGION_OPTIONS_SQL = """
SELECT region, row_number() OVER (ORDER BY region) AS place
FROM shoppers WHERE region IS NOT NULL GROUP BY region
"""


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income histogram for all customers, using 30 equal-width bins."""
    return dashboard.histogram(read_table(spark, data_dir, "shoppers"))


INCOME_HISTOGRAM_SQL = """
WITH incomes AS (
    SELECT income FROM shoppers WHERE isfinite(income)
), bins AS (
    SELECT min(income) AS lo, max(income) AS hi, unnest(range(1, if(lo = hi, 2, 31)))::INT AS bin
    FROM incomes HAVING count(*) > 0
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS lower_edge, lo + bin * (hi - lo) / 30 AS upper_edge,
       count(income) AS customers
FROM bins LEFT JOIN incomes
     ON bin = if(lo = hi, 1, least(30, floor(30 * (income - lo) / (hi - lo)) + 1))
GROUP BY bin, lo, hi
"""


def purchase_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of customers in each region who made a purchase."""
    return dashboard.purchase_rates(read_table(spark, data_dir, "shoppers"))


PURCHASE_RATE_BY_REGION_SQL = """
SELECT region, count(*) AS customers, avg(purchase) AS purchase_rate
FROM shoppers WHERE region IS NOT NULL GROUP BY region
"""


def spend_by_age_points(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] | None = ("North", "West"),
) -> DataFrame:
    """Return the spend-by-age scatter plot points for the given regions."""
    customers_df = read_table(spark, data_dir, "shoppers")
    return dashboard.spend_points(dashboard.filter_by_regions(customers_df, regions))


SPEND_POINTS_SQL = """
SELECT customer_id, age, spend, purchase FROM shoppers
WHERE region IN ('North', 'West') AND age IS NOT NULL AND isfinite(spend)
"""


def spend_by_age_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a deterministic sample of the scatter plot points, for datasets too large to plot."""
    points_df = dashboard.spend_points(read_table(spark, data_dir, "shoppers"))
    return dashboard.sample_points(points_df, fraction)


def spend_by_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, mean, exact median and max spend by age and purchase flag."""
    return dashboard.spend_profile(read_table(spark, data_dir, "shoppers"))


SPEND_PROFILE_SQL = """
SELECT age, purchase, count(*) AS customers, min(spend) AS min_spend, avg(spend) AS avg_spend,
       median(spend) AS median_spend, max(spend) AS max_spend
FROM shoppers WHERE age IS NOT NULL AND isfinite(spend) GROUP BY age, purchase
"""

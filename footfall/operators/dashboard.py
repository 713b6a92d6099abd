"""Metrics and chart data for the customer dashboard.

A selection is a list of regions. A null or empty list selects all customers, including those
without a region. Means ignore null and non-finite values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from footfall.domain import SEED
from footfall.functions.formatting import count_text, dollar_text, percent_text
from footfall.functions.numeric import equal_width_bin, finite, is_finite, total
from footfall.functions.seeded import SeededRandom
from footfall.operators.joins import null_safe_join
from footfall.operators.ordered import describe_values, with_global_row_number
from footfall.runtime.parallel import broadcast_if_small
from footfall.runtime.workspace import materialize

HISTOGRAM_BINS = 30
POINT_COLUMNS = ("customer_id", "age", "spend", "purchase")


def filter_by_regions(
    customers: DataFrame, regions: Sequence[str | None] | None
) -> DataFrame:
    """Filter customers to one selection, using a predicate that is pushed down to the scan."""
    return customers.filter(col("region").isin(*regions)) if regions else customers


def list_regions(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null regions, with ``place`` as the row number in code-point order."""
    return with_global_row_number(
        customers.select("region").dropna().distinct(), col("region")
    ).orderBy("place")


def key_figures(customers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``customers``, ``purchase_pct`` and ``avg_spend``, which includes non-buyers' zero spend."""
    return customers.groupBy(*group_cols).agg(
        count("*").alias("customers"),
        (100 * avg("purchase")).alias("purchase_pct"),
        avg(finite(col("spend"))).alias("avg_spend"),
    )


def with_display_text(metrics: DataFrame) -> DataFrame:
    """Add formatted text columns for the dashboard's three KPI cards."""
    return metrics.withColumns(
        {
            "customers_text": count_text(col("customers")),
            "purchase_text": percent_text(col("purchase_pct")),
            "spend_text": dollar_text(col("avg_spend")),
        }
    )


def purchase_rates(customers: DataFrame) -> DataFrame:
    """Compute the number of ``customers`` and the fraction who purchased (``purchase_rate``) per region."""
    return (
        customers.filter(col("region").isNotNull())
        .groupBy("region")
        .agg(count("*").alias("customers"), avg("purchase").alias("purchase_rate"))
    )


def histogram(
    customers: DataFrame, column: str = "income", num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count customers in equal-width bins between the min and max finite values, including empty bins."""
    value = col(column).cast("double")
    valid_customers = customers.filter(is_finite(value))
    min_value, max_value = valid_customers.agg(F.min(value), F.max(value)).first()
    if min_value == max_value:
        num_bins = 0 if min_value is None else 1
    low = lit(min_value).cast("double")
    high = lit(max_value).cast("double")
    counts = valid_customers.groupBy(
        equal_width_bin(value, low, high, num_bins).alias("bin")
    ).count()
    all_bins = customers.sparkSession.range(1, num_bins + 1).select(
        col("id").cast("int").alias("bin")
    )
    return all_bins.join(counts, "bin", "left").select(
        *_bin_columns(low, high, num_bins, "count")
    )


def _bin_columns(
    low: Column, high: Column, num_bins: int, count_col: str
) -> list[Column]:
    return [
        col("bin"),
        (low + (col("bin") - 1) * (high - low) / num_bins).alias("lower_edge"),
        (low + col("bin") * (high - low) / num_bins).alias("upper_edge"),
        coalesce(count_col, lit(0)).alias("customers"),
    ]


def _is_plottable() -> Column:
    return col("age").isNotNull() & is_finite(col("spend"))


def spend_points(customers: DataFrame) -> DataFrame:
    """Return one scatter plot point per customer with a non-null age and a finite spend."""
    return customers.filter(_is_plottable()).select(*POINT_COLUMNS)


def sample_points(points: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each point with probability ``fraction``, deterministically by seed and customer id."""
    return points.filter(
        SeededRandom(col("customer_id"), seed).unit("sample") < fraction
    )


def spend_profile(customers: DataFrame) -> DataFrame:
    """Aggregate the scatter plot points into spend statistics per age and purchase flag."""
    spend_stats = describe_values(spend_points(customers), ["age", "purchase"], "spend")
    return spend_stats.withColumnsRenamed(
        {
            "count": "customers",
            "min": "min_spend",
            "mean": "avg_spend",
            "median": "median_spend",
            "max": "max_spend",
        }
    )


class Selections:
    """Computes dashboard data for a whole table of selections (``filter_id``, ``regions``) at once.

    Customers are pre-aggregated once by region, and each selection rolls up those aggregates.
    Customer rows are only replicated per selection when the output itself is at that grain.

    Selections are equi-joined to customers on ``scope``: a region, or null for all customers.
    """

    def __init__(self, customers: DataFrame, selections: DataFrame) -> None:
        self._customers = customers
        self._ids = selections.select("filter_id")
        selected_regions = when(
            size("regions") > 0, array_distinct(array_compact("regions"))
        )
        scopes = coalesce(selected_regions, array(lit(None)))
        self._scopes = selections.select("filter_id", explode(scopes).alias("scope"))
        income = finite(col("income"))
        spend = finite(col("spend"))
        self._regions = materialize(
            customers.groupBy("region").agg(
                count("*").alias("customers"),
                F.sum("purchase").alias("purchase_sum"),
                count("purchase").alias("purchase_count"),
                F.sum(spend).alias("spend_sum"),
                count(spend).alias("spend_count"),
                F.min(income).alias("low"),
                F.max(income).alias("high"),
            )
        )
        self._selected = null_safe_join(
            _explode_scopes(self._regions), self._scopes, ["scope"]
        )

    def menu(self) -> DataFrame:
        """Return the available regions, as in :func:`list_regions`."""
        return list_regions(self._regions)

    def key_figures(self) -> DataFrame:
        """Compute :func:`key_figures` for every selection, including those that match no customers."""
        return (
            self._selected.unionByName(self._ids, allowMissingColumns=True)
            .groupBy("filter_id")
            .agg(
                total("customers").alias("customers"),
                (
                    100 * try_divide(F.sum("purchase_sum"), F.sum("purchase_count"))
                ).alias("purchase_pct"),
                try_divide(F.sum("spend_sum"), F.sum("spend_count")).alias("avg_spend"),
            )
        )

    def purchase_rates(self) -> DataFrame:
        """Compute :func:`purchase_rates` for every selection."""
        rate = try_divide("purchase_sum", "purchase_count").alias("purchase_rate")
        non_null_regions = self._selected.filter(col("region").isNotNull())
        return non_null_regions.select("filter_id", "region", "customers", rate)

    def income_histograms(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Compute an income :func:`histogram` for every selection, over that selection's own range.

        A region's customers are binned once per distinct range among the selections that include it.
        """
        range_keys = ["region", "low", "high"]
        ranges = self._selected.groupBy("filter_id").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        selection_regions = materialize(
            self._selected.select("filter_id", "region").join(ranges, "filter_id")
        )
        region_ranges = broadcast_if_small(
            selection_regions.select(*range_keys).distinct()
        )
        incomes = self._customers.filter(is_finite(col("income"))).select(
            "region", "income"
        )
        income_bin = equal_width_bin(col("income"), col("low"), col("high"), num_bins)
        counts = (
            null_safe_join(incomes, region_ranges, ["region"])
            .groupBy(*range_keys, income_bin.alias("bin"))
            .count()
        )
        low, high = col("low"), col("high")
        all_bins = explode(sequence(lit(1), when(high > low, num_bins).otherwise(1)))
        return (
            null_safe_join(selection_regions, counts, range_keys)
            .unionByName(
                ranges.dropna().withColumn("bin", all_bins), allowMissingColumns=True
            )
            .groupBy("filter_id", "low", "high", "bin")
            .agg(F.sum("count").alias("count"))
            .select("filter_id", *_bin_columns(low, high, num_bins, "count"))
        )

    def spend_points(self) -> DataFrame:
        """Return :func:`spend_points` for every selection."""
        points = _explode_scopes(self._customers.filter(_is_plottable()))
        selected = null_safe_join(points, broadcast_if_small(self._scopes), ["scope"])
        return selected.select("filter_id", *POINT_COLUMNS)


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once with a null ``scope`` (all customers) and once with its region, if it has one."""
    return df.withColumn("scope", explode(array_distinct(array(lit(None), "region"))))

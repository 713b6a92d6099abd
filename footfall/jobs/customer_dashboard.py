"""Customer dashboard job: precomputes all dashboard data for a table of region filters."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.operators.dashboard import HISTOGRAM_BINS, Selections, with_display_text
from footfall.operators.joins import union_by_name
from footfall.runtime.parallel import run_concurrently
from footfall.sources.files import OutputFolder
from footfall.sources.tables import SCHEMAS, read_parquet_with_schema


@dataclass(frozen=True)
class CustomerDashboard:
    """Job outputs. Field names match the output subdirectories."""

    panels: DataFrame
    """One ``amount`` per ``filter_id``, ``panel`` (kpi, region_rate or income) and ``item``."""
    histograms: DataFrame
    """Income bins and their edges for each filter, including empty bins."""
    points: DataFrame
    """Scatter plot data for each filter: age, spend and purchase per customer."""
    cards: DataFrame
    """KPIs and their display text for each filter."""
    menu: DataFrame
    """Available region filter options."""


def run_customer_dashboard(
    spark: SparkSession,
    customers_path: str,
    selections_path: str,
    output_dir: str,
    num_bins: int = HISTOGRAM_BINS,
) -> CustomerDashboard:
    """Write the dashboard tables as Parquet, overwriting any existing output."""
    selections = Selections(
        read_parquet_with_schema(spark, customers_path, SCHEMAS["shoppers"]),
        read_parquet_with_schema(spark, selections_path, SCHEMAS["region_filters"]),
    )
    output = OutputFolder(output_dir)

    def write_panels_and_histograms() -> tuple[DataFrame, DataFrame]:
        histograms = output.parquet(
            "histograms", selections.income_histograms(num_bins)
        )
        return (
            output.parquet("panels", _build_panels(selections, histograms)),
            histograms,
        )

    write_tasks = [
        write_panels_and_histograms,
        lambda: output.parquet("points", selections.spend_points()),
        lambda: output.parquet("cards", with_display_text(selections.key_figures())),
        lambda: output.parquet("menu", selections.menu()),
    ]
    panels_and_histograms, *other_outputs = run_concurrently(spark, write_tasks)
    return CustomerDashboard(*panels_and_histograms, *other_outputs)


def _build_panels(selections: Selections, histograms: DataFrame) -> DataFrame:
    def build_panel_columns(panel: str, item_col: str, amount_col: str) -> list[Column]:
        return [
            col("filter_id"),
            lit(panel).alias("panel"),
            col(item_col).cast("string").alias("item"),
            col(amount_col).cast("double").alias("amount"),
        ]

    kpis = selections.key_figures().unpivot("filter_id", None, "figure", "value")
    return union_by_name(
        [
            kpis.select(build_panel_columns("kpi", "figure", "value")),
            selections.purchase_rates().select(
                build_panel_columns("region_rate", "region", "purchase_rate")
            ),
            histograms.filter(col("customers") > 0).select(
                build_panel_columns("income", "bin", "customers")
            ),
        ]
    )

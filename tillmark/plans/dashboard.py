"""Dashboard job: builds the datasets for each dashboard page from the two CSV exports."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillmark.functions.dates import truncate_to_month
from tillmark.operators import customer_reports, sales_reports
from tillmark.operators.measures import measures, join_customer_metrics, total_measures
from tillmark.operators.orders import order_facts
from tillmark.operators.validation import reconcile_measures
from tillmark.session import run_concurrently
from tillmark.sources.csv_exports import read_export
from tillmark.sources.tables import COMPACT_PARQUET_OPTIONS, read_table, write_table
from tillmark.workspace import materialize_table

# Datasets that need line-level data, and the order columns that the remaining datasets use.
_LINE_DATASETS = {"country_concentration", "top_products"}
_ORDER_COLUMNS = ("customer_id", "invoice_no", "invoice_month", "country", "revenue")


class BrokenRelationshipError(ValueError):
    """The exports violate the one-to-many customer-to-line relationship that the measures rely on."""


def refresh_dashboard(
    spark: SparkSession,
    export_folder: str,
    dataset_folder: str,
    only: Collection[str] = (),
) -> DataFrame:
    """Write the datasets to `dataset_folder` and return each one's name, page and row count.

    The exports are parsed once, including every column. If they are corrupt or inconsistent, the job
    fails before overwriting any published dataset. Pass `only` to refresh a subset of the datasets.
    The lines are materialized only if a selected dataset needs line-level data.
    """

    def load_export(name: str, should_materialize: bool) -> DataFrame:
        df = read_export(spark, export_folder, name)
        if should_materialize:
            return materialize_table(df, **COMPACT_PARQUET_OPTIONS)
        # Count every column, since column pruning would hide malformed values in unused ones.
        return df.observe(f"imported_{name}", *map(count, df.columns))

    master, lines = run_concurrently(
        spark,
        lambda: load_export("customer_master", True),
        lambda: load_export(
            "clean_transactions", not only or not _LINE_DATASETS.isdisjoint(only)
        ),
    )
    month = truncate_to_month("invoice_date").alias("invoice_month")
    orders = order_facts(lines, [month, "country"]).select(*_ORDER_COLUMNS)
    orders = materialize_table(orders, **COMPACT_PARQUET_OPTIONS)
    enriched_orders = join_customer_metrics(orders, master)
    _check_referential_integrity(master, enriched_orders)

    def publish_dataset(
        page: str, name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        return write_table(build(), dataset_folder, name).selectExpr(
            f"'{name}' AS dataset", f"'{page}' AS page", "count(*) AS row_count"
        )

    jobs = [
        partial(publish_dataset, page, name, build)
        for page, datasets in _pages(master, lines, orders, enriched_orders).items()
        for name, build in datasets.items()
        if name in only or not only
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def reconcile_dashboard(
    spark: SparkSession, table_folder: str, dataset_folder: str
) -> DataFrame:
    """Reconcile the published total measures against the stage tables the exports came from.

    This catches problems the dashboard can't detect, such as a missing file in the line export.
    """
    lines, master = (
        read_table(spark, table_folder, name)
        for name in ("clean_transactions", "customer_master")
    )
    stage_totals = total_measures(
        lines.withColumnRenamed("total_price", "revenue"), master
    )
    return reconcile_measures(
        stage_totals, read_table(spark, dataset_folder, "measures_total")
    )


def _check_referential_integrity(master: DataFrame, enriched_orders: DataFrame) -> None:
    [(invalid_key_count,)] = master.selectExpr(
        "count(*) - count(DISTINCT customer_id)"
    ).collect()
    if invalid_key_count:
        raise BrokenRelationshipError(
            f"{invalid_key_count} customer rows have a repeated or null id"
        )
    if orphan := enriched_orders.where(
        "customer_id IS NOT NULL AND churned IS NULL"
    ).first():
        raise BrokenRelationshipError(
            f"customer {orphan.customer_id} has lines but no row"
        )


def _pages(
    master: DataFrame, lines: DataFrame, orders: DataFrame, enriched_orders: DataFrame
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    clv = master.withColumnRenamed("monetary", "historical_clv")
    return {
        "overview": {
            "measures_total": lambda: total_measures(orders, master),
            "monthly_revenue": lambda: sales_reports.monthly_revenue(orders),
            "country_concentration": lambda: sales_reports.country_concentration(lines),
            "top_products": lambda: sales_reports.top_products(lines),
        },
        "segments": {
            "segment_shares": lambda: customer_reports.segment_shares(master),
            "recency_frequency_map": lambda: customer_reports.recency_frequency_map(
                master
            ),
        },
        "value": {
            "clv_histogram": lambda: customer_reports.clv_histogram(master),
            "clv_by_segment": lambda: customer_reports.clv_by_segment(clv),
            "top_customers_by_clv": lambda: customer_reports.top_customers_by_clv(clv),
            "measures_by_country": lambda: measures(enriched_orders, ["country"]),
        },
        "churn": {
            "churn_by_segment": lambda: customer_reports.churn_by_segment(master),
            "revenue_at_risk": lambda: customer_reports.revenue_at_risk(master),
        },
    }

"""The nine stage tables of the customer-value job, and the reports that go with them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.assumptions import Assumptions
from tillmark.functions.money import exact_sum_if
from tillmark.operators import master, quality, rfm
from tillmark.operators.cleaning import IS_CLEAN, to_typed_lines, with_parsed_columns
from tillmark.operators.orders import order_facts
from tillmark.operators.segments import with_segment
from tillmark.rules import SCORE_COLUMNS
from tillmark.session import run_concurrently
from tillmark.sources.csv_exports import EXPORT_SCHEMAS, write_export

logger = logging.getLogger(__name__)

STAGE_NAMES = (
    "raw_transactions",
    "clean_transactions",
    "rfm_base",
    "rfm_scored",
    "rfm_segmented",
    "customer_tenure",
    "clv_analysis",
    "churn_analysis",
    "customer_master",
)

# Stages in build order. Stages within a step are independent of each other.
STEPS = (
    ("raw_transactions",),
    ("clean_transactions",),
    ("rfm_base",),
    ("rfm_scored", "customer_tenure"),
    ("rfm_segmented",),
    ("customer_master",),
    ("clv_analysis", "churn_analysis"),
)

# Stages that are plain projections of a run's scored `customers`.
_CUSTOMER_COLUMNS = {
    "rfm_base": rfm.BASE_COLUMNS,
    "rfm_scored": (*rfm.BASE_COLUMNS, *SCORE_COLUMNS),
    "customer_tenure": rfm.TENURE_COLUMNS,
}

# Revenue columns. Each stage has at most one.
_REVENUE_COLUMNS = {"total_price", "monetary", "historical_clv"}

_TOTALS_SCHEMA = pa.schema(
    {"table_name": pa.string(), "row_count": pa.int64(), "revenue": pa.float64()}
)


@dataclass
class Run:
    """State of a pipeline run: its input, assumptions, and the tables and reports built so far.

    Attributes:
        source_version: identifies the version of the input files, if known.
        customers: each customer's RFM values, tenure and scores, computed when first needed.
            They are independent of the assumptions and stay readable if stage tables are overwritten.
    """

    source: DataFrame
    assumptions: Assumptions
    tables: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, list[dict[str, Any]]] = field(default_factory=dict)
    source_version: str | None = None
    customers: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession for this run."""
        return self.source.sparkSession

    def build(
        self, stages: Sequence[str], save: Callable[[DataFrame, str], DataFrame]
    ) -> None:
        """Build one step's stages concurrently and add the DataFrames returned by `save` to `tables`.

        `save` must write the clean lines, because the `quality_profile` and `date_range` metrics
        are observed during that write.
        """

        def build_stage(stage: str) -> None:
            if stage == "clean_transactions":
                self._clean(save)
            else:
                self.tables[stage] = save(self._derive(stage), stage)
            logger.info("built %s", stage)

        if self.customers is None and any(
            stage in _CUSTOMER_COLUMNS for stage in stages
        ):
            orders = order_facts(self.tables["clean_transactions"])
            self.customers = rfm.with_scores(rfm.customer_facts(orders))
        run_concurrently(self.spark, *[partial(build_stage, stage) for stage in stages])

    def _clean(self, save: Callable[[DataFrame, str], DataFrame]) -> None:
        quality_observation = Observation()
        date_observation = Observation()
        parsed = with_parsed_columns(self.tables["raw_transactions"])
        valid_lines = parsed.observe(
            quality_observation, *quality.quality_aggregates()
        ).where(IS_CLEAN)
        lines = to_typed_lines(valid_lines).observe(
            date_observation, *quality.date_aggregates()
        )
        self.tables["clean_transactions"] = save(lines, "clean_transactions")
        self.note("quality_profile", [quality_observation.get])
        self.note("date_range", [date_observation.get])

    def _derive(self, stage: str) -> DataFrame:
        """Build a stage's DataFrame from `customers` or the upstream stages in `tables`."""
        if stage in _CUSTOMER_COLUMNS:
            return self.customers.select(*_CUSTOMER_COLUMNS[stage])
        tables = self.tables
        assumptions = self.assumptions

        def build_master_input() -> DataFrame:
            if self.customers is None:
                # After a restart, joining the persisted stages is cheaper than re-aggregating the lines.
                return tables["rfm_segmented"].join(
                    tables["customer_tenure"], "customer_id"
                )
            return with_segment(self.customers, assumptions.segment_rules)

        builders: dict[str, Callable[[], DataFrame]] = {
            "raw_transactions": lambda: self.source,
            "rfm_segmented": lambda: with_segment(
                tables["rfm_scored"], assumptions.segment_rules
            ),
            "customer_master": lambda: master.customer_master(
                build_master_input(), assumptions
            ),
            "clv_analysis": lambda: master.clv_analysis(
                tables["customer_master"], assumptions
            ),
            "churn_analysis": lambda: master.churn_analysis(
                tables["rfm_segmented"], assumptions
            ),
        }
        return builders[stage]()

    def report(self, reports: Mapping[str, DataFrame]) -> None:
        """Collect the reports not yet recorded. Each has only a few rows regardless of input size."""
        missing_names = [name for name in reports if name not in self.reports]
        results = run_concurrently(
            self.spark, *[reports[name].collect for name in missing_names]
        )
        for name, rows in zip(missing_names, results):
            self.note(name, [row.asDict() for row in rows])

    def note(self, name: str, rows: list[dict[str, Any]]) -> None:
        """Record a report and log its rows."""
        self.reports[name] = rows
        for row in rows:
            logger.info("%s: %s", name, ", ".join(f"{key}={row[key]}" for key in row))

    def export(self, output_folder: str, compression: str = "none") -> None:
        """Write both exports and compute the `export_totals` report in the same pass."""
        observations = {stage: Observation() for stage in EXPORT_SCHEMAS}
        tables = {
            stage: self.tables[stage].observe(
                observations[stage], *self._total_figures(stage)
            )
            for stage in EXPORT_SCHEMAS
        }
        export_for_dashboard(tables, output_folder, compression)
        self.note(
            "export_totals", [observation.get for observation in observations.values()]
        )

    def _total_figures(self, stage: str) -> list[Column]:
        revenue_columns = _REVENUE_COLUMNS.intersection(self.tables[stage].columns)
        revenue = (
            exact_sum_if("true", *revenue_columns)
            if revenue_columns
            else lit(None).cast("double")
        )
        table_name = lit(stage).alias("table_name")
        row_count = count("*").alias("row_count")
        return [table_name, row_count, revenue.alias("revenue")]

    def table_totals(self) -> DataFrame:
        """Return the row count and revenue, where applicable, for each stage of a finished run.

        Totals observed during cleaning or `export` are reused to avoid rescanning those tables.
        """
        [profile] = self.reports["quality_profile"]
        raw_totals = {
            "table_name": "raw_transactions",
            "row_count": profile["total_rows"],
        }
        observed = {
            row["table_name"]: row
            for row in [raw_totals, *self.reports.get("export_totals", [])]
        }
        observed_df = self.spark.createDataFrame(
            pa.Table.from_pylist(list(observed.values()), _TOTALS_SCHEMA)
        )
        scanned_totals = [
            self.tables[stage].agg(*self._total_figures(stage))
            for stage in STAGE_NAMES
            if stage not in observed
        ]
        return reduce(DataFrame.union, scanned_totals, observed_df)

    def table_sizes(self, row_counts: Mapping[str, int] | None = None) -> DataFrame:
        """Return the stage number, row count and column count for each stage of a finished run.

        Stages listed in `row_counts` are not scanned.
        """

        def count_rows(stage: str) -> DataFrame:
            if row_counts and stage in row_counts:
                return self.spark.sql(f"SELECT {row_counts[stage]}L AS row_count")
            return self.tables[stage].selectExpr("count(*) AS row_count")

        sizes = [
            count_rows(stage).selectExpr(
                f"'{stage}' AS table_name",
                f"{stage_no} AS stage_no",
                "row_count",
                f"{len(self.tables[stage].columns)} AS column_count",
            )
            for stage_no, stage in enumerate(STAGE_NAMES, start=1)
        ]
        return reduce(DataFrame.union, sizes)


def export_for_dashboard(
    tables: Mapping[str, DataFrame], output_folder: str, compression: str = "none"
) -> None:
    """Write the customer table and the clean lines as CSV, overwriting previous exports."""
    spark = tables["customer_master"].sparkSession
    write = partial(write_export, compression=compression)
    run_concurrently(
        spark,
        *[partial(write, tables[name], output_folder, name) for name in EXPORT_SCHEMAS],
    )
    logger.info("exported %s to %s", " and ".join(EXPORT_SCHEMAS), output_folder)

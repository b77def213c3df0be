"""Late-arriving corrections that restate or void whole invoices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators.campaigns import master_changes
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.joins import lookup_join
from tillmark.operators.master import master_from_orders
from tillmark.operators.orders import order_facts
from tillmark.schemas import RAW_COLUMNS
from tillmark.session import run_concurrently
from tillmark.workspace import materialize, materialize_table

_IS_VALID = "(revision_kind IN ('restate', 'void') AND invoice_no != '')"


def invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with an unsupported kind, such as drafts, or without an invoice number."""
    return revisions.where(f"{_IS_VALID} IS NOT TRUE")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each invoice, breaking ties by highest revision id.

    A revision with a null `revised_at` is treated as the oldest.
    """
    return (
        revisions.where(_IS_VALID)
        .groupBy("invoice_no")
        .agg(expr("max_by(struct(*), (revised_at, revision_id)) AS winner"))
        .select("winner.*")
    )


def restated_lines(latest_revisions: DataFrame) -> DataFrame:
    """Extract and clean the replacement line items from the output of `get_latest_revisions`."""
    lines = latest_revisions.where("revision_kind = 'restate'").select(
        "*", inline("new_lines")
    )
    return clean_transactions(lines.select(*RAW_COLUMNS))


def revision_impact(
    lines: DataFrame,
    revisions: DataFrame,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return the `master_changes` between the customer master before and after the revisions.

    Revisions replace whole invoices, so both versions share one aggregation of `lines` to orders.
    """
    spark = lines.sparkSession
    orders, latest_revisions = run_concurrently(
        spark,
        lambda: materialize_table(order_facts(lines)),
        lambda: materialize(get_latest_revisions(revisions)),
    )
    unchanged_orders = lookup_join(
        orders, latest_revisions.select("invoice_no"), ["invoice_no"], "left_anti"
    )
    revised_orders = unchanged_orders.unionByName(
        order_facts(restated_lines(latest_revisions))
    )
    old_master, new_master = run_concurrently(
        spark,
        lambda: master_from_orders(orders, assumptions),
        lambda: master_from_orders(revised_orders, assumptions),
    )
    return master_changes(old_master, new_master)

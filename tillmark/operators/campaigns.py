"""Marketing outputs: contact lists, control groups, campaign lift and customer record changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    expr,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
)

from tillmark.functions.evaluation import pushdown_barrier
from tillmark.functions.money import exact_sum
from tillmark.operators.joins import lookup_join, prefilter_by_keys, with_summary
from tillmark.operators.master import filter_identified_customers
from tillmark.operators.ranking import order_statistics, with_position
from tillmark.workspace import materialize, materialize_table

# Maps each segment to its campaign. Other segments are not contacted.
CAMPAIGNS = {
    "Cant Lose Them": "win_back",
    "At Risk": "win_back",
    "Hibernating": "light_reactivation",
    "Champions": "loyalty",
}

# Columns synced to downstream marketing systems.
SYNCED_COLUMNS = ("segment", "churn_status", "predicted_clv")


def _assign_campaigns(customers: DataFrame) -> DataFrame:
    """Add a `campaign` column based on segment, dropping customers without a campaign."""
    campaign_map = map_from_arrays(lit(list(CAMPAIGNS)), lit(list(CAMPAIGNS.values())))
    campaign = try_element_at(campaign_map, "segment").alias("campaign")
    return customers.select("*", pushdown_barrier(campaign)).where(
        "campaign IS NOT NULL"
    )


def retention_actions(master: DataFrame) -> DataFrame:
    """Return the full contact list for each campaign, ranked by descending spend."""
    detail_columns = ["segment", "churn_status", "monetary", "predicted_clv"]
    contacts = _assign_campaigns(master.select("customer_id", *detail_columns))
    ranked = with_position(
        contacts, [desc("monetary"), asc("customer_id")], ["campaign"]
    )
    return ranked.selectExpr(
        "customer_id", "campaign", "position AS contact_rank", *detail_columns
    )


def win_back_offers(
    lines: DataFrame, master: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Return each win-back contact with the active product they have spent most on, if any.

    A product is active if anyone bought it in the last `lookback_days` of the data.
    """
    customers = _assign_campaigns(master.select("customer_id", "segment"))
    contacts = materialize(customers.where("campaign = 'win_back'").drop("campaign"))
    last_purchase_date = expr("date(max(invoice_date)) AS last_bought_on")
    products = materialize(lines.groupBy("stock_code").agg(last_purchase_date))
    cutoff = products.selectExpr(
        f"date_sub(max(last_bought_on), {lookback_days}) AS recent_from"
    )
    active_products = with_summary(products, cutoff).where(
        "last_bought_on >= recent_from"
    )

    product_spend = materialize_table(
        prefilter_by_keys(
            lines.where("stock_code IS NOT NULL"), contacts, ["customer_id"]
        )
        .groupBy("customer_id", "stock_code")
        .agg(exact_sum("total_price").alias("product_spend"), last_purchase_date)
    )
    offer = struct("stock_code", "product_spend", "last_bought_on")
    top_products = (
        lookup_join(
            product_spend,
            active_products.select("stock_code"),
            ["stock_code"],
            "left_semi",
        )
        .groupBy("customer_id")
        .agg(min_by(offer, expr("(-product_spend, stock_code)")).alias("offer"))
    )
    return contacts.join(top_products, "customer_id", "left").select(
        *contacts.columns, "offer.*"
    )


def assign_control_group(
    master: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Flag `share` of each segment, rounded to the nearest customer, as `in_control`.

    Customers are ordered by a hash of their id and the seed, and the lowest hashes are held out.
    This gives a stratified sample of exact size, independent of row order and partitioning.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    sample_hash = expr(f"double(xxhash64({seed}L, customer_id))")
    hashed_customers = master.select("customer_id", "segment", sample_hash.alias("lot"))
    sample_size = f"floor(n * {share}D + 0.5D)"
    cutoffs = order_statistics(
        hashed_customers, ["segment"], "lot", "customer_id", [sample_size]
    )
    is_sampled = "if(lot = sort_value, customer_id <= sort_tie, lot < sort_value)"
    return with_summary(hashed_customers, cutoffs, ["segment"]).selectExpr(
        "customer_id", "segment", f"{is_sampled} IS TRUE AS in_control"
    )


def campaign_members(contact_log: DataFrame) -> DataFrame:
    """Deduplicate a contact log to one row per campaign and customer.

    Each row has the earliest `contacted_at` and the `in_control` flag. Campaign names are trimmed
    and lowercased. Rows without a campaign or customer are dropped, as are members with no contact
    time or with a missing or conflicting group assignment.
    """
    return (
        filter_identified_customers(contact_log)
        .groupBy(expr("nullif(lower(trim(campaign)), '') AS campaign"), "customer_id")
        .agg(
            F.min("contacted_at").alias("contacted_at"),
            expr(
                "if(min(in_control) = max(in_control), min(in_control), NULL) AS in_control"
            ),
        )
        .dropna()
    )


def campaign_response(
    members: DataFrame, lines: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare post-contact purchases between each campaign's contacted and control groups.

    `lift_pct` is the difference in response rates. It is only evidence that the campaign worked if
    it exceeds about twice its standard error, `lift_error_pct`.

    Args:
        members: group assignments at the time of contact, e.g. from `campaign_members`.
        lines: clean lines; only those within `window_days` after a member's contact are counted.
    """
    members = materialize(members)
    window_end = f"contacted_at + INTERVAL {window_days} DAYS"
    member_spend = (
        lookup_join(lines, members, ["customer_id"], "inner")
        .where(f"invoice_date >= contacted_at AND invoice_date < {window_end}")
        .groupBy("campaign", "customer_id")
        .agg(F.sum("total_price").alias("spend"))
    )
    group_filters = {"contacted": "NOT in_control", "control": "in_control"}
    metrics = {
        "customers": "count(*)",
        "response_pct": "avg(if(spend IS NULL, 0D, 100D))",
        "avg_spend": "avg(coalesce(spend, 0))",
    }
    variance = " + ".join(
        f"{group}_response_pct * (100 - {group}_response_pct) / {group}_customers"
        for group in group_filters
    )
    return (
        members.join(member_spend, ["campaign", "customer_id"], "left")
        .groupBy("campaign")
        .agg(
            *[
                expr(f"{agg_expr} FILTER (WHERE {condition}) AS {group}_{name}")
                for group, condition in group_filters.items()
                for name, agg_expr in metrics.items()
            ]
        )
        .selectExpr(
            "*",
            "contacted_response_pct - control_response_pct AS lift_pct",
            f"sqrt({variance}) AS lift_error_pct",
        )
    )


def master_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers added, removed or changed in a synced column between two snapshots."""
    old_side, new_side = (
        snapshot.select("customer_id", struct(*SYNCED_COLUMNS).alias(side))
        for side, snapshot in (("old", old), ("new", new))
    )
    change_kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        old_side.join(new_side, "customer_id", "full")
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "customer_id",
            f"{change_kind} AS change_kind",
            *[
                f"{side}.{name} AS {side}_{name}"
                for name in SYNCED_COLUMNS
                for side in ("old", "new")
            ],
        )
    )

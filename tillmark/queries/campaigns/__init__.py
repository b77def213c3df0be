"""Customer lists for marketing campaigns."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import campaigns, segments
from tillmark.operators.cleaning import clean_transactions
from tillmark.queries.inputs import build_master, read_lines
from tillmark.sources.tables import read_input, write_table
from tillmark.workspace import new_folder


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranked contact lists, partitioned by campaign."""
    contacts = campaigns.retention_actions(build_master(spark, data_dir))
    return write_table(
        contacts, new_folder(spark, "campaigns"), "contact_lists", ["campaign"]
    )


def win_back_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an offer for each win-back contact: their top product among those still being sold."""
    return campaigns.win_back_offers(
        read_lines(spark, data_dir), build_master(spark, data_dir)
    )


def campaign_control_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 10% sample of each segment to the campaign control group."""
    return campaigns.assign_control_group(build_master(spark, data_dir))


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed purchases between each logged campaign's contacts and its control group."""
    new_lines = clean_transactions(read_input(spark, data_dir, "transaction_feed"))
    records = new_lines.select(
        "record_id", "customer_id", "invoice_date", "total_price"
    ).distinct()
    members = campaigns.campaign_members(
        read_input(spark, data_dir, "campaign_contacts")
    )
    return campaigns.campaign_response(members, records)


def segments_by_rule_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer's segment under each analyst-defined rule set."""
    rules = read_input(spark, data_dir, "segment_rules")
    return segments.segments_by_rule_set(build_master(spark, data_dir), rules)

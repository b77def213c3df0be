"""Tests for unbiased, reproducible control group sampling and campaign lift measurement."""

import math
from datetime import datetime

import pytest

from tests.support import run_reference_sql, collect_sorted_rows, tuples_to_df
from tillmark.operators.campaigns import (
    campaign_members,
    campaign_response,
    assign_control_group,
)
from tillmark.queries import campaigns
from tillmark.queries.inputs import build_master
from tillmark.schemas import CAMPAIGN_CONTACTS
from tillmark.sources.tables import read_input


def test_samples_ten_percent_of_each_segment_uniformly(spark, data_folder):
    sample = campaigns.campaign_control_sample(spark, data_folder).toPandas()
    master = run_reference_sql("customer_master", data_folder).to_pandas()
    merged = sample.merge(master)
    assert len(merged) == len(sample) == len(master)
    for _, segment in merged.groupby("segment"):
        size = len(segment)
        assert abs(segment.in_control.sum() - size / 10) <= 0.5
        for sort_columns in (["customer_id"], ["monetary", "customer_id"]):
            flags = list(segment.sort_values(sort_columns).in_control)
            assert abs(
                sum(flags[: size // 2]) - sum(flags[size // 2 :])
            ) <= 2 * math.sqrt(size)


def test_control_assignment_depends_on_seed_not_partitioning(spark, sample_folder):
    master = build_master(spark, sample_folder)
    assignments = collect_sorted_rows(assign_control_group(master))
    assert (
        collect_sorted_rows(assign_control_group(master.repartition(5))) == assignments
    )
    assert collect_sorted_rows(assign_control_group(master, seed=1)) != assignments


def test_members_exclude_invalid_contacts_and_conflicting_assignments(spark):
    first = datetime(2025, 1, 6)
    later = datetime(2025, 1, 13)
    contacts = [
        *[(1, 1, "Spring ", later, None), (2, 1, "spring", first, False)],
        *[(3, 2, "spring", first, True), (4, 2, "spring", later, False)],
        *[
            (5, 3, "spring", None, True),
            (6, None, "spring", first, True),
            (7, 4, "", first, True),
        ],
    ]
    members = campaign_members(tuples_to_df(spark, contacts, CAMPAIGN_CONTACTS.toDDL()))
    assert collect_sorted_rows(members) == [("spring", 1, first, False)]


def test_response_matches_pandas_reference(spark, data_folder):
    feed = run_reference_sql("stream_clean_transactions", data_folder).to_pandas()
    members = campaign_members(
        read_input(spark, data_folder, "campaign_contacts")
    ).toPandas()
    lines = members.reset_index().merge(feed)
    in_window = (lines.invoice_date - lines.contacted_at).dt.days.between(0, 27)
    members["spend"] = lines[in_window].groupby("index").total_price.sum()

    actual = (
        campaigns.campaign_response(spark, data_folder).toPandas().set_index("campaign")
    )
    assert set(actual.index) == set(members.campaign) and members.spend.any()
    groups = members.fillna(0).groupby(["campaign", "in_control"]).spend
    for (campaign, in_control), spend in groups:
        metrics = actual.loc[campaign].filter(
            like="control_" if in_control else "contacted_"
        )
        assert list(metrics) == pytest.approx(
            [len(spend), 100 * (spend > 0).mean(), spend.mean()]
        )


def test_effective_campaign_shows_significant_lift(spark):
    customers = spark.range(1000).selectExpr(
        "int(id) AS customer_id", "'At Risk' AS segment"
    )
    members = assign_control_group(customers).selectExpr(
        "customer_id",
        "in_control",
        "'spring' AS campaign",
        "TIMESTAMP_NTZ '2025' AS contacted_at",
    )
    purchases = members.where("customer_id % 10 < if(in_control, 2, 6)").selectExpr(
        "customer_id", "contacted_at AS invoice_date", "10D AS total_price"
    )
    [(lift, std_error)] = collect_sorted_rows(
        campaign_response(members, purchases), "lift_pct", "lift_error_pct"
    )
    assert 3 < std_error < 6
    assert lift == pytest.approx(40, abs=2 * std_error)

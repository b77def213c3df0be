"""Mapping recency, frequency and monetary scores to business segments."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, element_at, expr, from_json, lit

from tillmark.operators.joins import lookup_join
from tillmark.rules import (
    CATCH_ALL,
    SCORE_COLUMNS,
    STANDARD_RULES,
    MAX_SCORE,
    SegmentRule,
    cell_labels,
)


def segment_label(rules: Sequence[SegmentRule] = STANDARD_RULES) -> Column:
    """Look up the segment label for a row's RFM score cell.

    An array lookup references each score once. With a CASE WHEN chain, Spark would inline the
    scoring expressions dozens of times into any filter on the segment.
    """
    labels = from_json(lit(json.dumps(cell_labels(rules))), "ARRAY<STRING>")
    cell_index = f"((r_score - 1) * {MAX_SCORE} + f_score - 1) * {MAX_SCORE} + m_score"
    return element_at(labels, expr(cell_index))


def with_segment(
    scored: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Add the concatenated RFM score code, such as '545', and the matching `segment`."""
    return scored.withColumns(
        {
            "rfm_segment_code": concat_ws("", *SCORE_COLUMNS),
            "segment": segment_label(rules),
        }
    )


def expand_score_cells(df: DataFrame) -> DataFrame:
    """Explode each row into all 125 combinations of the three scores."""
    for score_col in SCORE_COLUMNS:
        df = df.selectExpr("*", f"explode(sequence(1, {MAX_SCORE})) AS {score_col}")
    return df


def _first_matching_rules(rules: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the first matching rule, or null, for each score cell and `group_cols` group."""
    default_bounds = {
        f"{x}_{bound}": value
        for x in "rfm"
        for bound, value in (("min", 1), ("max", MAX_SCORE))
    }
    match_condition = " AND ".join(
        f"{x}_score BETWEEN {x}_min AND {x}_max" for x in "rfm"
    )
    rule_struct = f"(rule_rank, rule_id, segment_label, {', '.join(default_bounds)})"
    grouped_cells = expand_score_cells(rules.fillna(default_bounds)).groupBy(
        *group_cols, *SCORE_COLUMNS
    )
    return grouped_cells.agg(
        expr(f"min({rule_struct}) FILTER (WHERE {match_condition}) AS winner")
    )


def rules_from_table(
    table: DataFrame, rule_set: str | None = None
) -> tuple[SegmentRule, ...]:
    """Load an analyst-defined `rule_set` from a table, or tuned rules if no name is given.

    Rules that are never the first match are dropped, so at most 125 are collected regardless of
    the table's size.
    """
    if ("rule_set" in table.columns) != (rule_set is not None):
        raise ValueError(
            "name a rule set for a table of rule sets, and none for tuned rules"
        )
    if rule_set is None:
        tuned_rules = table.where(col("segment") != CATCH_ALL)
        rules = tuned_rules.selectExpr(
            "*", "rule_rank AS rule_id", "segment AS segment_label"
        )
    else:
        rules = table.where(col("rule_set") == rule_set)
    matched_rules = (
        _first_matching_rules(rules, []).select("winner").dropna().distinct().collect()
    )
    return tuple(SegmentRule(*rule[2:]) for (rule,) in sorted(matched_rules))


def segments_by_rule_set(master: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign every customer a segment under each analyst-defined rule set.

    The lowest `rule_rank` takes precedence, then the lowest `rule_id`; a null bound is unbounded.
    Rules are resolved once per score cell, so they can be applied with an equi-join on the scores.
    """
    return lookup_join(
        master, _first_matching_rules(rules, ["rule_set"]), SCORE_COLUMNS, "inner"
    ).selectExpr(
        "rule_set",
        "customer_id",
        "winner.rule_id",
        f"coalesce(winner.segment_label, '{CATCH_ALL}') AS segment_label",
        "segment AS standard_segment",
    )

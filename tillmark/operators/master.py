"""Customer lifetime value (CLV), churn status and the customer master table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.assumptions import DAYS_PER_MONTH, DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.money import round_half_away_from_zero
from tillmark.operators.rfm import BASE_COLUMNS, customer_facts, segmented_customers
from tillmark.schemas import CUSTOMER_MASTER

IS_CHURNED = "churn_status = 'Churned'"
IS_ACTIVE = "churn_status = 'Active'"


def filter_identified_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null (unparseable) customer id, as they can't be attributed to a customer."""
    return df.where("customer_id IS NOT NULL")


def with_clv(
    customers: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Add average order value, monthly purchase rate and predicted CLV over the assumed lifespan.

    The prediction uses unrounded inputs. Frequency is deliberately not cancelled out of the
    formula, as that would change the last floating-point digit and some of the rounded cents.
    """
    order_value = "monetary / frequency"
    rate = f"frequency / (greatest(tenure_days, {assumptions.floor_days}) / {DAYS_PER_MONTH}D)"
    return customers.withColumns(
        {
            "aov": round_half_away_from_zero(order_value),
            "monthly_purchase_rate": round_half_away_from_zero(rate, 4),
            "predicted_clv": round_half_away_from_zero(
                f"({order_value}) * ({rate}) * {assumptions.lifespan_months}"
            ),
        }
    )


def with_churn_status(
    customers: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Flag customers whose recency exceeds the churn threshold. Null recency counts as active."""
    status = f"if(recency > {assumptions.churn_days}, 'Churned', 'Active')"
    return customers.withColumn("churn_status", expr(status))


def with_clv_and_churn_status(
    customers: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Filter to identified customers and add the CLV and churn status columns."""
    return with_churn_status(
        with_clv(filter_identified_customers(customers), assumptions), assumptions
    )


def valued_customers(
    orders: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute CLV and churn status from `order_facts`, skipping the ranking needed for RFM scores."""
    return with_clv_and_churn_status(customer_facts(orders), assumptions)


def clv_analysis(
    segmented: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return historical and predicted CLV per customer, given segmented customers with tenure."""
    return with_clv(filter_identified_customers(segmented), assumptions).selectExpr(
        "customer_id",
        "recency",
        "frequency",
        "monetary AS historical_clv",
        "tenure_days",
        "aov",
        "monthly_purchase_rate",
        f"{assumptions.lifespan_months} AS estimated_lifespan_months",
        "predicted_clv",
        "segment",
    )


def churn_analysis(
    segmented: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return each customer's RFM values, segment and churn status."""
    flagged = with_churn_status(filter_identified_customers(segmented), assumptions)
    return flagged.select(*BASE_COLUMNS, "segment", "churn_status")


def customer_master(
    segmented: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return RFM scores, segment, CLV and churn status, given segmented customers with tenure."""
    return with_clv_and_churn_status(segmented, assumptions).selectExpr(
        *CUSTOMER_MASTER.names
    )


def master_from_orders(
    orders: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build the customer master directly from `order_facts`, skipping the intermediate tables."""
    return customer_master(
        segmented_customers(orders, assumptions.segment_rules), assumptions
    )

SELECT
    customer_id, recency, frequency, monetary AS historical_clv, tenure_days, aov,
    monthly_purchase_rate, 12 AS estimated_lifespan_months, predicted_clv, segment
FROM customer_master

SELECT
    snapshot_month, customer_id, recency, frequency, monetary, rfm_segment_code, segment,
    predicted_clv, churn_status
FROM scoped_masters JOIN snapshot_months ON scope = snapshot_month::VARCHAR

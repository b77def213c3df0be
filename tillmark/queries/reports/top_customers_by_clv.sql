SELECT
    row_number() OVER (ORDER BY predicted_clv DESC, customer_id)::INTEGER AS clv_rank,
    customer_id, segment, monetary AS historical_clv, predicted_clv
FROM customer_master
QUALIFY clv_rank <= 20

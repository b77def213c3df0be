SELECT
    customer_id, segment, predicted_clv,
    min(invoice_date) AS returned_at,
    returned_at::DATE - last_purchase::DATE AS days_away,
    sum(total_price) AS revenue_won_back
FROM stream_clean_transactions
JOIN customer_master USING (customer_id)
JOIN customer_tenure USING (customer_id)
WHERE churn_status = 'Churned' AND invoice_date::DATE > (SELECT reference_day FROM clean_date_range)
GROUP BY customer_id, segment, predicted_clv, last_purchase

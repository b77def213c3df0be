SELECT
    invoice_date::DATE AS invoice_day,
    country,
    sum(total_price) AS revenue,
    count(DISTINCT invoice_no) AS total_orders,
    revenue / total_orders AS avg_order_value
FROM stream_clean_transactions
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2

SELECT
    customer_id,
    min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice_no) AS frequency,
    sum(total_price::DECIMAL(38, 6))::VARCHAR::DOUBLE AS monetary,
    count(record_id) AS stream_rows
FROM kept_lines
WHERE source IN ('history', 'feed') AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING stream_rows > 0

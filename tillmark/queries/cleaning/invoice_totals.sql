SELECT
    invoice_no,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units,
    sum(total_price) AS order_value,
    min(invoice_date) AS first_line_at,
    max(invoice_date) AS last_line_at,
    count(DISTINCT stock_code) AS products,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries,
    greatest(customers, countries, count(DISTINCT invoice_date::DATE)) > 1 AS conflicting
FROM clean_transactions
GROUP BY invoice_no

-- The clean lines of every source.
SELECT
    source, record_id, sent_at, invoice_no, stock_code, description, units AS quantity,
    moment AS invoice_date, price AS unit_price, customer AS customer_id, country,
    units * price AS total_price
FROM typed_lines
WHERE is_clean

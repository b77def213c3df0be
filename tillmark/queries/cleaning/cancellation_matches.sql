WITH purchases AS (
    SELECT customer_id, stock_code, invoice_date, max(invoice_no) AS invoice_no
    FROM clean_transactions
    GROUP BY ALL
),
cancelled AS (SELECT * FROM typed_lines WHERE source = 'history' AND is_cancelled)
SELECT
    c.invoice_no, c.stock_code, c.customer AS customer_id, c.units AS quantity,
    c.moment AS cancelled_at, p.invoice_no AS purchase_invoice_no, p.invoice_date AS purchased_at,
    c.moment::DATE - p.invoice_date::DATE AS days_between
FROM cancelled AS c ASOF LEFT JOIN purchases AS p
    ON c.customer = p.customer_id AND c.stock_code = p.stock_code AND c.moment >= p.invoice_date

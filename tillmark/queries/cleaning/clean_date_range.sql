SELECT
    count(*) AS clean_rows,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM raw_transactions) AS kept_pct,
    count(*) FILTER (invoice_date IS NULL) AS undated_rows,
    min(invoice_date) AS first_invoice_date,
    max(invoice_date) AS last_invoice_date,
    max(invoice_date)::DATE AS reference_day
FROM clean_transactions

SELECT
    file_id, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
    fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS unit_price,
    fields[7] AS customer_id, fields[8] AS country
FROM landing_records
WHERE accepted AND record_no > 1 AND len(fields) = 8

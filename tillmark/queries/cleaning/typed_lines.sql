-- The lines of every source with their typed values, whether or not cleaning keeps them.
WITH sources AS (
    SELECT 'history' AS source, * FROM raw_transactions
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM transaction_feed
    UNION ALL BY NAME SELECT 'landing' AS source, * FROM landing_load
    UNION ALL BY NAME SELECT 'restated' AS source, * FROM restated_lines
),
numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
        FOR x IN [
            regexp_replace(t, '^[\s\v]+|[\s\v]+$', '', 'g')
            FOR t IN [quantity, unit_price, customer_id, invoice_date]
        ]
    ] AS n
    FROM sources
)
SELECT
    * EXCLUDE (n),
    try_cast(round(n[1]) AS INTEGER) AS units,
    n[2] AS price,
    try_cast(round(n[3]) AS INTEGER) AS customer,
    CASE WHEN n[4] >= -693593 AND n[4] < 2958466 THEN TIMESTAMP '1899-12-30'
        + to_days(floor(n[4])::INTEGER)
        + to_microseconds(round((n[4] - floor(n[4])) * 86400e6)::BIGINT)
    END AS moment,
    coalesce(customer_id, '') = '' AS is_guest,
    coalesce(invoice_no[1] = 'C', false) AS is_cancelled,
    coalesce(units <= 0 OR price <= 0, false) AS is_non_positive,
    coalesce(invoice_no[1] != 'C' AND units > 0 AND price > 0, false) AS is_sale,
    is_sale AND NOT is_guest AS is_clean
FROM numbers

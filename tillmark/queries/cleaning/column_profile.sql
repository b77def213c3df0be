WITH cells AS (
    SELECT
        unnest(range(1, 9)) AS place,
        unnest([
            invoice_no, stock_code, description, country,
            quantity, invoice_date, unit_price, customer_id
        ]) AS text,
        unnest([
            NULL, NULL, NULL, NULL, units IS NULL, moment IS NULL, price IS NULL, customer IS NULL
        ]) AS unread
    FROM typed_lines
    WHERE source = 'history'
),
names AS (
    SELECT unnest(range(1, 9)) AS place, unnest([
        'invoice_no', 'stock_code', 'description', 'country',
        'quantity', 'invoice_date', 'unit_price', 'customer_id'
    ]) AS column_name
)
SELECT
    column_name,
    count(cells.place) - count(text) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(DISTINCT text) AS distinct_values,
    max(length(text))::INTEGER AS max_length,
    CASE WHEN names.place > 4 THEN count(*) FILTER (unread AND text != '') END AS unreadable_rows
FROM names LEFT JOIN cells ON names.place = cells.place
GROUP BY column_name, names.place

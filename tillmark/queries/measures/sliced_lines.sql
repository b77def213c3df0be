-- Each clean line once for every slice that selects it. A slice is named by a list of texts.
WITH lines AS (
    SELECT l.*, m.segment, date_trunc('month', invoice_date)::DATE::VARCHAR AS month
    FROM clean_transactions AS l LEFT JOIN customer_master AS m USING (customer_id)
)
SELECT ['product', stock_code] AS slice, customer_id, invoice_no, total_price FROM lines
UNION ALL
SELECT
    ['subtotal', flags, if(flags[1] = 'y', month, NULL), if(flags[2] = 'y', country, NULL),
        if(flags[3] = 'y', segment, NULL)],
    customer_id, invoice_no, total_price
FROM lines, unnest(['nnn', 'nny', 'nyn', 'nyy', 'ynn', 'yny', 'yyn', 'yyy']) AS subsets (flags)
UNION ALL
SELECT ['filter', filter_id::VARCHAR], customer_id, invoice_no, total_price
FROM lines JOIN report_filters
    ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (coalesce(len(stock_codes), 0) = 0 OR list_contains(stock_codes, stock_code))
    AND (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))
    AND (date_from IS NULL OR invoice_date::DATE >= date_from)
    AND (date_to IS NULL OR invoice_date::DATE <= date_to)

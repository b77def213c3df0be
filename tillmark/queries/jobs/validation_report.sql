WITH checks (check_name, expected, actual) AS (
    SELECT 'clean_rows',
        (SELECT count(*) FROM raw_transactions) - (SELECT count(*) FROM rejected_lines), count(*)
    FROM clean_transactions
    UNION ALL
    SELECT 'date_range', 0, count(*) FILTER (year(invoice_date) NOT IN (2023, 2024))
    FROM clean_transactions
    UNION ALL
    SELECT 'stage_customers', count(DISTINCT customer_id), least(
        (SELECT count(DISTINCT customer_id) FROM rfm_segmented),
        (SELECT count(DISTINCT customer_id) FROM customer_master)
    )
    FROM clean_transactions
    UNION ALL
    SELECT 'master_rows', count(DISTINCT customer_id), count(*) FROM customer_master
    UNION ALL
    SELECT 'revenue', coalesce(sum(total_price::DECIMAL(38, 6)), 0),
        (SELECT coalesce(sum(monetary::DECIMAL(38, 6)), 0) FROM churn_analysis)
    FROM clean_transactions WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'churn_customers', count(*), (SELECT coalesce(sum(customers), 0) FROM churn_summary)
    FROM customer_master
    UNION ALL
    SELECT 'segment_customers', count(*), (SELECT coalesce(sum(customers), 0) FROM segment_report)
    FROM rfm_base
    UNION ALL
    SELECT 'null_id_lines', 0, count(*) - count(customer_id) FROM clean_transactions
)
SELECT
    check_name, expected::DOUBLE AS expected, actual::DOUBLE AS actual,
    abs(expected - actual) < 0.005 AS ok
FROM checks

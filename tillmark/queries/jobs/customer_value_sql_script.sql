SELECT 'raw_transactions' AS table_name, 1 AS stage_no, count(*) AS row_count, 8 AS column_count
FROM raw_transactions
UNION ALL SELECT 'clean_transactions', 2, count(*), 9 FROM clean_transactions
UNION ALL SELECT 'rfm_base', 3, count(*), 4 FROM rfm_base
UNION ALL SELECT 'rfm_scored', 4, count(*), 7 FROM rfm_scored
UNION ALL SELECT 'rfm_segmented', 5, count(*), 9 FROM rfm_segmented
UNION ALL SELECT 'customer_tenure', 6, count(*), 4 FROM customer_tenure
UNION ALL SELECT 'clv_analysis', 7, count(*), 10 FROM clv_analysis
UNION ALL SELECT 'churn_analysis', 8, count(*), 6 FROM churn_analysis
UNION ALL SELECT 'customer_master', 9, count(*), 14 FROM customer_master

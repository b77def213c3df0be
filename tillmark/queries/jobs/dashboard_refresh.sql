SELECT 'measures_total' AS dataset, 'overview' AS page, count(*) AS row_count FROM measures_total
UNION ALL SELECT 'monthly_revenue', 'overview', count(*) FROM monthly_revenue
UNION ALL SELECT 'country_concentration', 'overview', count(*) FROM country_concentration
UNION ALL SELECT 'top_products', 'overview', count(*) FROM top_products
UNION ALL SELECT 'segment_shares', 'segments', count(*) FROM segment_shares
UNION ALL SELECT 'recency_frequency_map', 'segments', count(*) FROM recency_frequency_map
UNION ALL SELECT 'clv_histogram', 'value', count(*) FROM clv_histogram
UNION ALL SELECT 'clv_by_segment', 'value', count(*) FROM clv_by_segment
UNION ALL SELECT 'top_customers_by_clv', 'value', count(*) FROM top_customers_by_clv
UNION ALL SELECT 'measures_by_country', 'value', count(*) FROM measures_by_country
UNION ALL SELECT 'churn_by_segment', 'churn', count(*) FROM churn_by_segment
UNION ALL SELECT 'revenue_at_risk', 'churn', count(*) FROM revenue_at_risk

WITH stacked AS (
    SELECT 'recency' AS measure, recency::DOUBLE AS amount, r_score AS score FROM rfm_scored
    UNION ALL SELECT 'frequency', frequency, f_score FROM rfm_scored
    UNION ALL SELECT 'monetary', monetary, m_score FROM rfm_scored
),
marked AS (
    SELECT *, count(DISTINCT score) OVER (PARTITION BY measure, amount) > 1 AS is_tied FROM stacked
)
SELECT
    measure, score, count(*) AS customers, min(amount) AS lowest, max(amount) AS highest,
    count(*) FILTER (is_tied) AS tied_customers
FROM marked
GROUP BY measure, score

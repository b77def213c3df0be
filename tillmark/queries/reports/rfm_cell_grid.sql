SELECT
    r_score, f_score, m_score, segment,
    count(customer_id) AS customers,
    count(*) FILTER (churn_status = 'Churned') AS churned_customers,
    coalesce(sum(monetary), 0) AS revenue
FROM score_cells LEFT JOIN customer_master USING (r_score, f_score, m_score, segment)
GROUP BY ALL

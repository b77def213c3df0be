SELECT
    customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_segment_code, segment
FROM scoped_customers
WHERE scope = 'history'

-- The 125 combinations of scores, each with its code and the first standard segment that it fits.
WITH bounds (priority, segment, r_min, r_max, f_min, f_max, m_min, m_max) AS (
    VALUES
        (1, 'Champions', 4, 5, 4, 5, 4, 5),
        (2, 'Loyal Customers', 3, 5, 3, 5, 3, 5),
        (3, 'New Customers', 4, 5, 1, 2, 1, 5),
        (4, 'Potential Loyalist', 3, 5, 1, 2, 1, 2),
        (5, 'At Risk', 1, 2, 4, 5, 4, 5),
        (6, 'Cant Lose Them', 1, 2, 3, 5, 1, 5),
        (7, 'Hibernating', 1, 2, 1, 2, 1, 2),
        (8, 'Lost', 1, 1, 1, 1, 1, 5),
        (9, 'Others', 1, 5, 1, 5, 1, 5)
)
SELECT
    r::INTEGER AS r_score,
    f::INTEGER AS f_score,
    m::INTEGER AS m_score,
    (100 * r + 10 * f + m)::VARCHAR AS rfm_segment_code,
    arg_min(segment, priority) AS segment
FROM bounds,
    generate_series(r_min, r_max) AS rs (r),
    generate_series(f_min, f_max) AS fs (f),
    generate_series(m_min, m_max) AS ms (m)
GROUP BY r, f, m

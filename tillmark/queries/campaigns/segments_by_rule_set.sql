WITH tried AS (
    SELECT *, (
        r_score < r_min OR r_score > r_max OR f_score < f_min OR f_score > f_max
        OR m_score < m_min OR m_score > m_max
    ) IS NOT TRUE AS fits
    FROM customer_master, segment_rules
)
SELECT
    rule_set,
    customer_id,
    if(fits, rule_id, NULL) AS rule_id,
    if(fits, segment_label, 'Others') AS segment_label,
    segment AS standard_segment
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY rule_set, customer_id ORDER BY fits DESC, rule_rank, tried.rule_id
) = 1

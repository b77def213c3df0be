SELECT
    customer_id,
    CASE
        WHEN o.segment IS NULL THEN 'added' WHEN n.segment IS NULL THEN 'removed' ELSE 'changed'
    END AS change_kind,
    o.segment AS old_segment, n.segment AS new_segment,
    o.churn_status AS old_churn_status, n.churn_status AS new_churn_status,
    o.predicted_clv AS old_predicted_clv, n.predicted_clv AS new_predicted_clv
FROM customer_master AS o
FULL JOIN (SELECT * FROM scoped_masters WHERE scope = 'revised') AS n USING (customer_id)
WHERE (
    o.segment = n.segment AND o.churn_status = n.churn_status AND o.predicted_clv = n.predicted_clv
) IS NOT TRUE

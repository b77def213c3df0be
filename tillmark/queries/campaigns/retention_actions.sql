SELECT
    customer_id,
    campaign,
    row_number() OVER (PARTITION BY campaign ORDER BY monetary DESC, customer_id) AS contact_rank,
    segment, churn_status, monetary, predicted_clv
FROM customer_master JOIN (
    VALUES
        ('Cant Lose Them', 'win_back'),
        ('At Risk', 'win_back'),
        ('Hibernating', 'light_reactivation'),
        ('Champions', 'loyalty')
) AS campaigns (segment, campaign) USING (segment)

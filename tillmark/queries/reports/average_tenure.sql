SELECT count(nullif(tenure_days, 0)) AS customers, avg(nullif(tenure_days, 0)) AS avg_tenure_days
FROM customer_tenure

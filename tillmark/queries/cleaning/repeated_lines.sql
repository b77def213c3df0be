SELECT *, (copies - 1) * total_price AS extra_revenue
FROM (SELECT *, count(*) AS copies FROM clean_transactions GROUP BY ALL)
WHERE copies > 1

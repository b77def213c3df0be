SELECT recency, frequency, segment, count(*) AS customers, sum(monetary) AS revenue
FROM customer_master
GROUP BY ALL

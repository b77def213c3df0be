SELECT customer_id, recency, frequency, monetary, segment, churn_status FROM customer_master

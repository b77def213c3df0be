SELECT customer_id, recency, frequency, monetary FROM rfm_segmented

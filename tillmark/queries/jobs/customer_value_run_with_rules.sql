SELECT customer_master.* REPLACE (coalesce(segment_label, 'Others') AS segment)
FROM customer_master
LEFT JOIN (SELECT * FROM segments_by_rule_set WHERE rule_set = 'mailing') USING (customer_id)

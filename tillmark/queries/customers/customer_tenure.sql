SELECT customer_id, first_purchase, last_purchase, tenure_days
FROM scoped_customers
WHERE scope = 'history'

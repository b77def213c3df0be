SELECT * FROM customer_master

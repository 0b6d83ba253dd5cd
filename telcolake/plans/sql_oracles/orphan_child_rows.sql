-- Child rows whose customer id never occurs among the customers.
SELECT 'customer_billing' AS table_name, customer_id, count(*) AS rows FROM customer_billing WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'customer_location' AS table_name, customer_id, count(*) AS rows FROM customer_location WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'customer_payments' AS table_name, customer_id, count(*) AS rows FROM customer_payments WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'customer_services' AS table_name, customer_id, count(*) AS rows FROM customer_services WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'devices' AS table_name, customer_id, count(*) AS rows FROM devices WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id

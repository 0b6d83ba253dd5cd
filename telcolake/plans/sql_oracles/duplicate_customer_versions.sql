-- Customers seen in more than one record version.
SELECT customer_id, count(*) AS versions, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen FROM customers GROUP BY customer_id HAVING count(*) > 1

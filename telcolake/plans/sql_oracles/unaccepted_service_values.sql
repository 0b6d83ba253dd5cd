-- Service values outside the known list.
SELECT service, count(*) AS rows, count(DISTINCT customer_id) AS customers FROM customer_services WHERE service NOT IN ('voice', 'sms', 'data', 'tv', 'bundle', 'roaming', 'international') GROUP BY service

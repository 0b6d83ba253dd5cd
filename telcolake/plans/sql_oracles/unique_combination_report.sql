-- Repeated column combinations in the typed layer.
WITH repeated AS (
  SELECT 'customers' AS table_name, ['customer_id'] AS column_names, n FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id)
  UNION ALL SELECT 'customer_billing', ['customer_id', 'last_payment_date', 'monthly_bill_usd'], n FROM (SELECT count(*) AS n FROM customer_billing GROUP BY customer_id, last_payment_date, monthly_bill_usd)
  UNION ALL SELECT 'customer_location', ['customer_id', 'latitude', 'longitude'], n FROM (SELECT count(*) AS n FROM customer_location GROUP BY customer_id, latitude, longitude)
  UNION ALL SELECT 'customer_services', ['customer_id', 'service', 'ingestion_timestamp'], n FROM (SELECT count(*) AS n FROM customer_services GROUP BY customer_id, service, ingestion_timestamp)
  UNION ALL SELECT 'devices', ['customer_id', 'device_brand', 'device_model'], n FROM (SELECT count(*) AS n FROM devices GROUP BY customer_id, device_brand, device_model)
)
SELECT table_name, column_names, count(*) FILTER (n > 1) AS failures, sum(n - 1)::BIGINT AS surplus_rows, failures = 0 AS passed
FROM repeated GROUP BY table_name, column_names

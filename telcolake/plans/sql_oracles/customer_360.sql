-- One profile row per cleaned customer.
WITH dict AS (SELECT DISTINCT domain, variant, standard FROM variant_dictionaries),
c_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, source_file_name DESC, record_pos DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, age DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST, operator DESC NULLS LAST, plan_type DESC NULLS LAST, registration_date DESC NULLS LAST, status DESC NULLS LAST, credit_score DESC NULLS LAST) AS rn FROM customers) WHERE rn = 1),
c_std AS (
  SELECT l.customer_id,
    coalesce(d1.standard, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(l.first_name), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '')) AS first_name,
    coalesce(d2.standard, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(l.last_name), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '')) AS last_name,
    CASE WHEN regexp_full_match(l.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(trim(l.email)) END AS email,
    CASE WHEN length(regexp_replace(l.phone_number, '[^0-9]', '', 'g')) BETWEEN 7 AND 15 THEN l.phone_number END AS phone_number,
    CASE WHEN l.age BETWEEN 0 AND 120 THEN l.age END AS age,
    coalesce(d3.standard, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(l.country), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '')) AS country,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(coalesce(d4.standard, l.city)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '') AS city,
    coalesce(d5.standard, lower(trim(l.operator))) AS operator,
    coalesce(d6.standard, 'undefined') AS plan_type,
    CASE WHEN l.registration_date BETWEEN DATE '2000-01-01' AND DATE '2025-06-30' THEN l.registration_date END AS registration_date,
    coalesce(d7.standard, 'undefined') AS status,
    CASE WHEN l.credit_score BETWEEN 0 AND 1000 THEN l.credit_score END AS credit_score,
    l.ingestion_timestamp
  FROM c_latest l
  LEFT JOIN dict d1 ON d1.domain = 'first_name' AND d1.variant = lower(l.first_name)
  LEFT JOIN dict d2 ON d2.domain = 'last_name' AND d2.variant = lower(l.last_name)
  LEFT JOIN dict d3 ON d3.domain = 'country' AND d3.variant = lower(trim(l.country))
  LEFT JOIN dict d4 ON d4.domain = 'city' AND d4.variant = lower(l.city)
  LEFT JOIN dict d5 ON d5.domain = 'operator' AND d5.variant = lower(l.operator)
  LEFT JOIN dict d6 ON d6.domain = 'plan_type' AND d6.variant = lower(trim(l.plan_type))
  LEFT JOIN dict d7 ON d7.domain = 'status' AND d7.variant = lower(trim(l.status))
),
C AS (SELECT * FROM c_std WHERE age IS NOT NULL AND email IS NOT NULL AND customer_id IS NOT NULL),
b_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, last_payment_date, monthly_bill_usd ORDER BY ingestion_timestamp DESC, source_file_name DESC, record_pos DESC, monthly_data_gb DESC NULLS LAST, credit_limit DESC NULLS LAST, data_usage_current_month DESC NULLS LAST) AS rn FROM customer_billing) WHERE rn = 1),
B AS (
  SELECT md5(concat_ws('|', b.customer_id::VARCHAR, coalesce(b.last_payment_date::VARCHAR, ''), coalesce(b.monthly_bill_usd::VARCHAR, ''))) AS billing_id,
    b.customer_id,
    CASE WHEN b.last_payment_date BETWEEN DATE '2000-01-01' AND DATE '2025-06-30' THEN b.last_payment_date END AS last_payment_date,
    CASE WHEN b.monthly_bill_usd >= 0 AND b.monthly_bill_usd < 100000 THEN b.monthly_bill_usd END AS monthly_bill_usd,
    CASE WHEN b.credit_limit >= 0 AND b.credit_limit < 1000000 THEN b.credit_limit END AS credit_limit,
    CASE WHEN b.data_usage_current_month >= 0 THEN b.data_usage_current_month END AS data_usage_current_month,
    CASE WHEN b.monthly_data_gb < 0 THEN 0.0 ELSE b.monthly_data_gb END AS monthly_data_gb,
    b.ingestion_timestamp
  FROM b_latest b WHERE b.customer_id IN (SELECT customer_id FROM C)
),
p_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY ingestion_timestamp DESC, source_file_name DESC, record_pos DESC, customer_id DESC NULLS LAST, payment_date DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST) AS rn FROM customer_payments) WHERE rn = 1),
P AS (
  SELECT p.payment_id, p.customer_id,
    CASE WHEN p.payment_date BETWEEN DATE '2000-01-01' AND DATE '2025-06-30' THEN p.payment_date END AS payment_date,
    CASE WHEN p.amount > 0 AND p.amount < 10000000 THEN p.amount END AS amount,
    CASE WHEN lower(trim(p.status)) IN ('paid', 'pending', 'failed') THEN lower(trim(p.status)) END AS status,
    p.ingestion_timestamp
  FROM p_latest p
  WHERE p.customer_id IN (SELECT customer_id FROM C) AND p.status IS NOT NULL AND NOT (p.status = 'paid' AND p.amount IS NULL)
),
s_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, service, ingestion_timestamp ORDER BY source_file_name DESC, record_pos DESC) AS rn FROM customer_services) WHERE rn = 1),
S AS (
  SELECT s.customer_id, lower(s.service) AS service_type, s.ingestion_timestamp
  FROM s_latest s
  WHERE s.customer_id IN (SELECT customer_id FROM C) AND lower(s.service) IN ('data', 'voice', 'sms', 'tv', 'bundle')
),
d_latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, device_brand, device_model ORDER BY ingestion_timestamp DESC, source_file_name DESC, record_pos DESC) AS rn FROM devices) WHERE rn = 1),
D AS (
  SELECT d.customer_id, coalesce(db.standard, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(d.device_brand), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '')) AS brand,
    'MODEL ' || regexp_replace(d.device_model, '[^0-9]', '', 'g') AS model, d.ingestion_timestamp
  FROM d_latest d LEFT JOIN dict db ON db.domain = 'brand' AND db.variant = lower(trim(d.device_brand))
  WHERE d.customer_id IN (SELECT customer_id FROM C)
)
SELECT c.customer_id, c.plan_type, c.operator, c.country, c.city, c.status, c.credit_score,
  coalesce(b.bill_rows, 0) AS bill_rows, b.max_bill,
  coalesce(d.brands, []::VARCHAR[]) AS brands, coalesce(s.services, []::VARCHAR[]) AS services,
  coalesce(p.payments, 0) AS payments, coalesce(p.failed_payments, 0) AS failed_payments, CAST(p.pending_amount AS DECIMAL(22,2)) AS pending_amount
FROM C c
LEFT JOIN (SELECT customer_id, count(*) AS bill_rows, max(monthly_bill_usd) AS max_bill FROM B GROUP BY customer_id) b USING (customer_id)
LEFT JOIN (SELECT customer_id, list_sort(list_distinct(list(brand))) AS brands FROM D WHERE brand IS NOT NULL GROUP BY customer_id) d USING (customer_id)
LEFT JOIN (SELECT customer_id, list_sort(list_distinct(list(service_type))) AS services FROM S GROUP BY customer_id) s USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS payments, count(*) FILTER (WHERE status = 'failed') AS failed_payments,
             sum(amount) FILTER (WHERE status = 'pending' AND amount > 0) AS pending_amount FROM P GROUP BY customer_id) p USING (customer_id)

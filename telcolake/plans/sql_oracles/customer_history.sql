-- Periods of equal standardised plan, carrier, place and status per customer.
WITH dict AS (SELECT DISTINCT domain, variant, standard FROM variant_dictionaries),
versions AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY source_file_name DESC, record_pos DESC) = 1),
std AS (
  SELECT v.customer_id, v.ingestion_timestamp AS seen_at,
    coalesce(p.standard, 'undefined') AS plan_type,
    coalesce(o.standard, lower(trim(v.operator))) AS operator,
    coalesce(k.standard, array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(v.country), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '')) AS country,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(coalesce(c.standard, v.city)), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+')], '') AS city,
    coalesce(s.standard, 'undefined') AS status
  FROM versions v
  LEFT JOIN dict p ON p.domain = 'plan_type' AND p.variant = lower(trim(v.plan_type))
  LEFT JOIN dict o ON o.domain = 'operator' AND o.variant = lower(v.operator)
  LEFT JOIN dict k ON k.domain = 'country' AND k.variant = lower(trim(v.country))
  LEFT JOIN dict c ON c.domain = 'city' AND c.variant = lower(v.city)
  LEFT JOIN dict s ON s.domain = 'status' AND s.variant = lower(trim(v.status))
),
marked AS (
  SELECT *, coalesce((plan_type, operator, country, city, status) IS DISTINCT FROM lag((plan_type, operator, country, city, status)) OVER w, true)
    OR row_number() OVER w = 1 AS starts
  FROM std WINDOW w AS (PARTITION BY customer_id ORDER BY seen_at)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY seen_at) AS period FROM marked),
periods AS (
  SELECT customer_id, period, min(seen_at) AS valid_from, arg_min((plan_type, operator, country, city, status), seen_at) AS s, count(*) AS versions
  FROM numbered GROUP BY customer_id, period
)
SELECT customer_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
  s[1] AS plan_type, s[2] AS operator, s[3] AS country, s[4] AS city, s[5] AS status, versions
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)

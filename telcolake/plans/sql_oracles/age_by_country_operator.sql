-- Customers by country, carrier and age group.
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
C AS (SELECT * FROM c_std WHERE age IS NOT NULL AND email IS NOT NULL AND customer_id IS NOT NULL)
SELECT country, operator, CASE WHEN age BETWEEN 0 AND 17 THEN 'Teen' WHEN age BETWEEN 18 AND 25 THEN 'Young Adult' WHEN age BETWEEN 26 AND 45 THEN 'Adult' WHEN age > 45 THEN 'Senior' END AS age_group, count(*) AS customer_count FROM C WHERE age IS NOT NULL GROUP BY ALL

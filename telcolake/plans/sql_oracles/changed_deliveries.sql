-- Deliveries whose content differs from the digest in force for their file name.
WITH ordered AS (
  SELECT *, lag(content_md5) OVER (PARTITION BY source_file_name ORDER BY landed_at, delivery_id) AS prev_md5 FROM landed_files
), ledger AS (
  SELECT source_file_name, arg_max(content_md5, recorded_at) AS ledger_md5 FROM load_ledger GROUP BY source_file_name
), marked AS (
  SELECT o.delivery_id, o.source_file_name, o.content_md5, coalesce(o.prev_md5, l.ledger_md5) AS previous_md5
  FROM ordered o LEFT JOIN ledger l USING (source_file_name)
)
SELECT delivery_id, source_file_name, content_md5, previous_md5 FROM marked WHERE previous_md5 IS NULL OR previous_md5 <> content_md5

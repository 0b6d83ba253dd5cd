-- Distinct seed spellings with their agreed standard, entry count and conflict flag.
SELECT domain, raw, CASE WHEN count(DISTINCT standard) = 1 THEN min(standard) END AS standard, count(*) AS entries, count(DISTINCT standard) > 1 AS conflict
FROM mapping_dictionaries GROUP BY domain, raw

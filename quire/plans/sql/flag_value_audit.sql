SELECT flag, raw_value, count(*) AS row_count,
       CASE raw_value WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS parsed
FROM (SELECT 'royaltied' AS flag, royaltied AS raw_value FROM catalog
      UNION ALL SELECT 'public_domain_work', public_domain_work FROM catalog)
GROUP BY flag, raw_value

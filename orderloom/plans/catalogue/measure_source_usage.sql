-- uses: measure_mentions
SELECT source_name, count(*) AS measure_count, (row_number() OVER (ORDER BY source_name))::INT AS sort_no
FROM measure_mentions
GROUP BY source_name

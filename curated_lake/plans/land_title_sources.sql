-- Rows landed per source.
SELECT 'title_basics' AS source, true AS landed, CAST(count(*) AS BIGINT) AS rows FROM title_basics
UNION ALL SELECT 'title_ratings', true, count(*) FROM title_ratings

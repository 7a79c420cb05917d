-- Per delivery day: lines, distinct titles and late lines.
SELECT deliveryDate AS deliverydate, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
       CAST(count(*) FILTER (WHERE (CAST(landedAt AS DATE) > deliveryDate + INTERVAL 1 DAY)) AS BIGINT) AS late_lines
FROM rating_deliveries GROUP BY deliveryDate

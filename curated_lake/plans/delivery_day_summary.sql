-- Per delivery day: lines, titles, repeats, corrected titles, late lines and landing span.
WITH per_line AS (
  SELECT tconst, averageRating, numVotes, deliveryDate, landedAt, count(*) AS n FROM rating_deliveries GROUP BY ALL
),
per_title AS (
  SELECT deliveryDate, tconst, count(*) AS versions FROM per_line GROUP BY ALL
),
days AS (
  SELECT deliveryDate, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT tconst) AS BIGINT) AS titles,
         CAST(count(*) FILTER (WHERE (CAST(landedAt AS DATE) > deliveryDate + INTERVAL 1 DAY)) AS BIGINT) AS late_lines, min(landedAt) AS first_landed, max(landedAt) AS last_landed
  FROM rating_deliveries GROUP BY deliveryDate
)
SELECT d.deliveryDate AS deliverydate, lines, titles,
       lines - (SELECT count(*) FROM per_line p WHERE p.deliveryDate = d.deliveryDate) AS repeated_lines,
       CAST((SELECT count(*) FROM per_title t WHERE t.deliveryDate = d.deliveryDate AND versions >= 2) AS BIGINT) AS corrected_titles,
       late_lines, first_landed, last_landed
FROM days d

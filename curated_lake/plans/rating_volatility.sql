-- Days with a finite rating per title, changes between them in date order, and the spread.
WITH eff AS (
  SELECT tconst, deliveryDate, averageRating AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, deliveryDate ORDER BY landedAt DESC) AS rn FROM rating_deliveries
  ) t WHERE rn = 1
),
rated AS (
  SELECT tconst, deliveryDate, TRY_CAST(trim(text) AS DOUBLE) AS r FROM eff
  WHERE regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
steps AS (SELECT tconst, r, lag(r) OVER (PARTITION BY tconst ORDER BY deliveryDate) AS before FROM rated)
SELECT tconst, count(*) AS days, count(*) FILTER (WHERE r <> before) AS changes,
       min(r) AS lowest, max(r) AS highest, max(r) - min(r) AS spread
FROM steps GROUP BY tconst

-- Ratings file with delivered titles replaced by their latest delivered line.
WITH eff AS (
  SELECT tconst, averageRating, numVotes, deliveryDate, landedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, deliveryDate ORDER BY landedAt DESC) AS rn FROM rating_deliveries
  ) t WHERE rn = 1
),
latest AS (
  SELECT tconst, averageRating, numVotes, deliveryDate, landedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY deliveryDate DESC, landedAt DESC) AS rn FROM rating_deliveries
  ) t WHERE rn = 1
),
upserted AS (
  SELECT tconst, averageRating, numVotes, 'file' AS origin FROM title_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM rating_deliveries d WHERE d.tconst = r.tconst)
  UNION ALL
  SELECT tconst, averageRating, numVotes, 'delivery' AS origin FROM latest
)
SELECT * FROM upserted

-- The hundred titles with the largest vote gain from first to last delivery.
WITH eff AS (
  SELECT tconst, averageRating, numVotes, deliveryDate, landedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, deliveryDate ORDER BY landedAt DESC) AS rn FROM rating_deliveries
  ) t WHERE rn = 1
),
latest AS (
  SELECT tconst, averageRating, numVotes, deliveryDate, landedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY deliveryDate DESC, landedAt DESC) AS rn FROM rating_deliveries
  ) t WHERE rn = 1
)
SELECT CAST(rank AS INTEGER) AS rank, tconst, first_votes, last_votes, gain FROM (
  SELECT row_number() OVER (ORDER BY gain DESC, tconst) AS rank, * FROM (
    SELECT tconst, arg_min(v, deliveryDate) AS first_votes, arg_max(v, deliveryDate) AS last_votes,
           CAST(arg_max(v, deliveryDate) AS BIGINT) - CAST(arg_min(v, deliveryDate) AS BIGINT) AS gain
    FROM (SELECT tconst, deliveryDate, (CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS v FROM eff) e
    WHERE v IS NOT NULL GROUP BY tconst HAVING count(*) >= 2
  ) g
) t WHERE rank <= 100

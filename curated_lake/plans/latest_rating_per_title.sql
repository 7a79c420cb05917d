-- Each delivered title's latest effective line, parsed.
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
SELECT tconst, (CASE WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS averagerating, (CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS numvotes,
       deliveryDate AS deliverydate, landedAt AS landedat
FROM latest

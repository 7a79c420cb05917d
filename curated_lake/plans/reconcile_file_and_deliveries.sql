-- Ratings-file lines whose values differ from the latest delivered values.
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
SELECT r.tconst, (CASE WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS file_averagerating, (CASE WHEN regexp_full_match(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS file_numvotes,
       (CASE WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) AS delivered_averagerating, (CASE WHEN regexp_full_match(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS delivered_numvotes
FROM title_ratings r JOIN latest l ON r.tconst = l.tconst
WHERE (CASE WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END) IS DISTINCT FROM (CASE WHEN isnan((CASE WHEN regexp_full_match(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN NULL ELSE (CASE WHEN regexp_full_match(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(l.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END)
   OR (CASE WHEN regexp_full_match(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS DISTINCT FROM (CASE WHEN regexp_full_match(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(l.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END)

-- Joined movie rows removed by the null drop, with missing columns and raw texts.
WITH j AS (
  SELECT b.tconst, b.startYear AS ry, b.runtimeMinutes AS rr, r.averageRating AS ra, r.numVotes AS rv,
         (CASE WHEN regexp_full_match(regexp_replace(b.startYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(b.startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(b.startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS sy, (CASE WHEN regexp_full_match(regexp_replace(b.runtimeMinutes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(b.runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(b.runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS rm,
         (CASE WHEN regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS ar, (CASE WHEN regexp_full_match(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS nv
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst WHERE b.titleType = 'movie'
)
SELECT tconst, missing, raw_values FROM (
  SELECT tconst,
         list_filter([CASE WHEN sy IS NULL THEN 'startyear' END, CASE WHEN rm IS NULL THEN 'runtimeminutes' END,
                      CASE WHEN ar IS NULL OR isnan(ar) THEN 'averagerating' END, CASE WHEN nv IS NULL THEN 'numvotes' END],
                     lambda x: x IS NOT NULL) AS missing,
         [ry, rr, ra, rv] AS raw_values
  FROM j
) t WHERE len(missing) > 0

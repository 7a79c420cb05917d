-- Curated ids whose rows differ before and after applying the deliveries.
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
),
b_movies AS (
  SELECT tconst, primaryTitle AS primarytitle, originalTitle AS originaltitle,
         (CASE WHEN regexp_full_match(regexp_replace(isAdult, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS isadult,
         (CASE WHEN regexp_full_match(regexp_replace(startYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS startyear,
         (CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS runtimeminutes,
         genres
  FROM title_basics WHERE titleType = 'movie'
),
b_ratings AS (
  SELECT tconst, (CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS averagerating, (CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS numvotes FROM title_ratings
),
b_joined AS (
  SELECT m.tconst, primarytitle, originaltitle, isadult, startyear, runtimeminutes, averagerating, numvotes, genres
  FROM b_movies m JOIN b_ratings r ON m.tconst = r.tconst
),
b_merged AS (
  SELECT * FROM b_joined
  WHERE startyear IS NOT NULL AND runtimeminutes IS NOT NULL AND numvotes IS NOT NULL
    AND averagerating IS NOT NULL AND NOT isnan(averagerating)
),
before_rows AS (
  SELECT tconst, primarytitle, originaltitle, isadult, startyear, runtimeminutes, averagerating, numvotes FROM b_merged
),
b_bridge AS (
  SELECT DISTINCT tconst, genero
  FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genero FROM b_merged WHERE genres IS NOT NULL) t
),
movies AS (
  SELECT tconst, primaryTitle AS primarytitle, originalTitle AS originaltitle,
         (CASE WHEN regexp_full_match(regexp_replace(isAdult, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS isadult,
         (CASE WHEN regexp_full_match(regexp_replace(startYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS startyear,
         (CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS runtimeminutes,
         genres
  FROM title_basics WHERE titleType = 'movie'
),
ratings AS (
  SELECT tconst, (CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS averagerating, (CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS numvotes FROM upserted
),
joined AS (
  SELECT m.tconst, primarytitle, originaltitle, isadult, startyear, runtimeminutes, averagerating, numvotes, genres
  FROM movies m JOIN ratings r ON m.tconst = r.tconst
),
merged AS (
  SELECT * FROM joined
  WHERE startyear IS NOT NULL AND runtimeminutes IS NOT NULL AND numvotes IS NOT NULL
    AND averagerating IS NOT NULL AND NOT isnan(averagerating)
),
curated AS (
  SELECT tconst, primarytitle, originaltitle, isadult, startyear, runtimeminutes, averagerating, numvotes FROM merged
),
bridge AS (
  SELECT DISTINCT tconst, genero
  FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genero FROM merged WHERE genres IS NOT NULL) t
),
b AS (SELECT *, count(*) AS n FROM before_rows GROUP BY ALL),
a AS (SELECT *, count(*) AS n FROM curated GROUP BY ALL),
diff AS (
  SELECT DISTINCT coalesce(b.tconst, a.tconst) AS tconst FROM b FULL JOIN a
    ON b.tconst IS NOT DISTINCT FROM a.tconst AND b.primarytitle IS NOT DISTINCT FROM a.primarytitle
   AND b.originaltitle IS NOT DISTINCT FROM a.originaltitle AND b.isadult IS NOT DISTINCT FROM a.isadult
   AND b.startyear IS NOT DISTINCT FROM a.startyear AND b.runtimeminutes IS NOT DISTINCT FROM a.runtimeminutes
   AND b.averagerating IS NOT DISTINCT FROM a.averagerating AND b.numvotes IS NOT DISTINCT FROM a.numvotes
  WHERE coalesce(b.n, 0) <> coalesce(a.n, 0)
),
rb AS (SELECT tconst, count(*) AS c FROM before_rows GROUP BY 1),
ra AS (SELECT tconst, count(*) AS c FROM curated GROUP BY 1)
SELECT d.tconst,
       CASE WHEN rb.c IS NULL THEN 'added' WHEN ra.c IS NULL THEN 'removed' ELSE 'updated' END AS change,
       CAST(coalesce(rb.c, 0) AS BIGINT) AS rows_before, CAST(coalesce(ra.c, 0) AS BIGINT) AS rows_after
FROM diff d LEFT JOIN rb ON d.tconst = rb.tconst LEFT JOIN ra ON d.tconst = ra.tconst

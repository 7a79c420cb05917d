-- Distinct (tconst, genero) pairs of the curated movies.
WITH movies AS (
  SELECT tconst, primaryTitle AS primarytitle, originalTitle AS originaltitle,
         (CASE WHEN regexp_full_match(regexp_replace(isAdult, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS isadult,
         (CASE WHEN regexp_full_match(regexp_replace(startYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS startyear,
         (CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS runtimeminutes,
         genres
  FROM title_basics WHERE titleType = 'movie'
),
ratings AS (
  SELECT tconst, (CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(averageRating, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS averagerating, (CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) AS numvotes FROM title_ratings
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
)
SELECT tconst, genero FROM bridge

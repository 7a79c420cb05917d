-- Per delivered column: rows, nulls, markers, blanks, unparsable and distinct values.
SELECT 'title_basics' AS table_name, 'tconst' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT tconst AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'titleType' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT titleType AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'primaryTitle' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT primaryTitle AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'originalTitle' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT originalTitle AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'isAdult' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE (v IS NOT NULL AND v <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT isAdult AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'startYear' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE (v IS NOT NULL AND v <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT startYear AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'endYear' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE (v IS NOT NULL AND v <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT endYear AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'runtimeMinutes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE (v IS NOT NULL AND v <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT runtimeMinutes AS v FROM title_basics) t
UNION ALL
SELECT 'title_basics' AS table_name, 'genres' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT genres AS v FROM title_basics) t
UNION ALL
SELECT 'title_ratings' AS table_name, 'tconst' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT tconst AS v FROM title_ratings) t
UNION ALL
SELECT 'title_ratings' AS table_name, 'averageRating' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE v IS NOT NULL AND v <> '\N' AND ((CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(v, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL OR isnan((CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(v, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) END)) OR isinf((CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(v, '^\s+|\s+$', '', 'g')), '[+-]?(nan|inf|infinity)') THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) END)))) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT averageRating AS v FROM title_ratings) t
UNION ALL
SELECT 'title_ratings' AS table_name, 'numVotes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE v = '\N') AS BIGINT) AS markers, CAST(count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE (v IS NOT NULL AND v <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL)) AS BIGINT) AS unparsable, CAST(count(DISTINCT v) AS BIGINT) AS distinct_values FROM (SELECT numVotes AS v FROM title_ratings) t

-- Title lines whose integer fields hold unparsable text, with the bad column names.
SELECT * FROM (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres,
         list_filter([CASE WHEN (isAdult IS NOT NULL AND isAdult <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(isAdult, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(isAdult, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'isAdult' END, CASE WHEN (startYear IS NOT NULL AND startYear <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(startYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(startYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'startYear' END,
                      CASE WHEN (endYear IS NOT NULL AND endYear <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(endYear, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(endYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(endYear, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'endYear' END, CASE WHEN (runtimeMinutes IS NOT NULL AND runtimeMinutes <> '\N' AND (CASE WHEN regexp_full_match(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(TRY_CAST(regexp_replace(runtimeMinutes, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL) THEN 'runtimeMinutes' END],
                     lambda x: x IS NOT NULL) AS bad_columns
  FROM title_basics
) t WHERE len(bad_columns) > 0

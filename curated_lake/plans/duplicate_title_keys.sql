-- Title ids on two or more lines, with distinct versions.
SELECT tconst, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS versions, count(*) > 1 AS conflicting
FROM (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, count(*) AS n
      FROM title_basics GROUP BY ALL) t
GROUP BY tconst HAVING sum(n) >= 2

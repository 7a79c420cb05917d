-- Rating ids on two or more lines, with distinct value pairs.
SELECT tconst, CAST(sum(n) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS versions, count(*) > 1 AS conflicting
FROM (SELECT tconst, averageRating, numVotes, count(*) AS n FROM title_ratings GROUP BY ALL) t
GROUP BY tconst HAVING sum(n) >= 2

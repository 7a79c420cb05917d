-- Lines per exact title type.
SELECT titleType, CAST(count(*) AS BIGINT) AS lines, titleType = 'movie' AS kept_by_movie_filter
FROM title_basics GROUP BY titleType

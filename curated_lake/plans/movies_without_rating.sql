-- Movie lines whose tconst matches no ratings line.
SELECT tconst, primaryTitle, startYear FROM title_basics b
WHERE titleType = 'movie' AND NOT EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = b.tconst)

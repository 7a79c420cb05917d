-- Ratings lines whose tconst matches no title line.
SELECT tconst, averageRating, numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)

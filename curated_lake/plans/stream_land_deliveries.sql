-- Each distinct whole delivery line once.
SELECT DISTINCT tconst, averageRating, numVotes, deliveryDate, landedAt FROM rating_deliveries

-- Every delivery line with its lateness flag.
SELECT tconst, averageRating, numVotes, deliveryDate, landedAt, (CAST(landedAt AS DATE) > deliveryDate + INTERVAL 1 DAY) AS late FROM rating_deliveries

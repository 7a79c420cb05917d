-- Distinct delivery lines of 2026-03-15.
SELECT DISTINCT tconst, averageRating, numVotes, deliveryDate, landedAt FROM rating_deliveries
WHERE deliveryDate = DATE '2026-03-15'

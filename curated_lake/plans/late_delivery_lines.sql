-- Delivery lines that landed after the day following their date.
SELECT tconst, deliveryDate AS deliverydate, landedAt AS landedat,
       CAST(date_diff('day', deliveryDate, CAST(landedAt AS DATE)) - 1 AS INTEGER) AS days_late
FROM rating_deliveries WHERE (CAST(landedAt AS DATE) > deliveryDate + INTERVAL 1 DAY)

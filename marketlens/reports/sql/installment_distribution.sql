WITH cards AS (
    SELECT payment_installments AS installments FROM completed_payments
    WHERE payment_type = 'credit_card' AND payment_installments IS NOT NULL
)
SELECT installments, count(*) AS payments, payments / (SELECT count(*) FROM cards) AS share,
       (SELECT avg(installments) FROM cards) AS mean_installments
FROM cards
GROUP BY installments

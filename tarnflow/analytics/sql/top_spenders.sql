WITH totals AS (
    SELECT location, user_id, count(*) AS purchases, sum(round(amount * 100)::BIGINT)::BIGINT AS total_cents
    FROM (SELECT DISTINCT * FROM lake)
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND location IS NOT NULL AND amount BETWEEN 10 AND 500
    GROUP BY ALL
)
SELECT location, (row_number() OVER (PARTITION BY location ORDER BY total_cents DESC, user_id))::INT AS place,
    user_id, purchases, total_cents
FROM totals QUALIFY place <= 10

WITH dated AS (
    SELECT user_id, event_timestamp::DATE AS event_day, event_type, epoch_us(event_timestamp) AS us
    FROM lake WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), logins AS (SELECT user_id, event_day, min(us) AS login_us FROM dated WHERE event_type = 'login' GROUP BY ALL),
clicks AS (
    SELECT user_id, event_day, min(us) AS click_us FROM dated JOIN logins USING (user_id, event_day)
    WHERE event_type = 'click' AND us > login_us GROUP BY ALL
), purchases AS (
    SELECT user_id, event_day, min(us) AS purchase_us FROM dated JOIN clicks USING (user_id, event_day)
    WHERE event_type = 'purchase' AND us > click_us GROUP BY ALL
)
SELECT event_day, count(*) AS logged_in, count(click_us) AS clicked, count(purchase_us) AS purchased,
    count(purchase_us) / count(*) AS conversion, avg((purchase_us - login_us) / 1e6) AS mean_seconds
FROM logins LEFT JOIN clicks USING (user_id, event_day) LEFT JOIN purchases USING (user_id, event_day) GROUP BY ALL

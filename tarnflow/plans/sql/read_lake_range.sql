SELECT strftime(folder_day, '%Y') AS "year", strftime(folder_day, '%m') AS "month", strftime(folder_day, '%d') AS "day",
    event_id, user_id, event_timestamp, device, location, amount
FROM lake WHERE event_type = 'purchase' AND folder_day BETWEEN DATE '2025-11-28' AND DATE '2025-12-03'

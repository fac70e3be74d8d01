WITH RECURSIVE held AS (SELECT DISTINCT letter_id, match_id FROM letter_elements WHERE match_id IS NOT NULL),
links AS (SELECT DISTINCT a.letter_id, b.letter_id AS other FROM held a JOIN held b USING (match_id)),
reach(letter_id, other) AS (
    FROM links UNION SELECT reach.letter_id, links.other FROM reach JOIN links ON reach.other = links.letter_id
), placed AS (SELECT letter_id, min(other) AS incident_id FROM reach GROUP BY letter_id),
failures AS (SELECT match_id, count(*) AS n FROM held GROUP BY match_id)
SELECT incident_id, count(DISTINCT letter_id) AS letters, count(DISTINCT match_id) AS events, max(n) AS max_failures,
    min(appended_at) AS first_at, max(appended_at) AS last_at
FROM placed JOIN held USING (letter_id) JOIN failures USING (match_id) JOIN letters_read USING (letter_id)
GROUP BY incident_id

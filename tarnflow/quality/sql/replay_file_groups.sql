WITH RECURSIVE held AS (SELECT DISTINCT object_key, match_id FROM parsed_lines WHERE match_id IS NOT NULL),
shared AS (
    SELECT a.object_key, b.object_key AS other, match_id
    FROM held a JOIN held b USING (match_id) WHERE a.object_key <> b.object_key
), links AS (SELECT DISTINCT object_key, other FROM shared),
reach(object_key, other) AS (
    FROM links UNION SELECT reach.object_key, links.other FROM reach JOIN links ON reach.other = links.object_key
), placed AS (SELECT object_key, min(other) AS group_key, count(*) AS group_files FROM reach GROUP BY object_key),
sizes AS (
    SELECT group_key, count(DISTINCT match_id) AS group_events FROM placed JOIN held USING (object_key) GROUP BY ALL
)
SELECT object_key, group_key, group_files, group_events, count(DISTINCT match_id) AS shared_ids
FROM placed JOIN sizes USING (group_key) JOIN shared USING (object_key) GROUP BY ALL

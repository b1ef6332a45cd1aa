WITH RECURSIVE wrote AS (SELECT DISTINCT user_id AS a, reciever_id AS b FROM message_actions),
links AS (SELECT a, b FROM wrote INTERSECT SELECT b, a FROM wrote),
smallest(user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([a, b]) AS id FROM wrote) WHERE id IS NOT NULL
    UNION ALL
    SELECT b, min(changed.component_id)
    FROM smallest changed JOIN links ON a = changed.user_id JOIN recurring.smallest known ON known.user_id = b
    WHERE changed.component_id < known.component_id GROUP BY b
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest

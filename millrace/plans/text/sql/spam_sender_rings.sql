WITH RECURSIVE posts AS (
    SELECT record_key AS sender, clean_text, count(*) AS messages
    FROM ${message_verdicts}
    WHERE record_key IS NOT NULL AND reason LIKE 'forbidden:%'
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT DISTINCT a.sender, b.sender AS other
    FROM posts a JOIN posts b ON a.clean_text = b.clean_text AND a.sender <> b.sender
), reached AS (
    SELECT sender, sender AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (sender) WHERE origin < other
), members AS (
    SELECT sender, min(origin) AS ring FROM reached GROUP BY sender
)
SELECT sender, ring, count(*) OVER (PARTITION BY ring) AS ring_size,
    (sum(sum(messages)) OVER (PARTITION BY ring))::BIGINT AS ring_messages
FROM members JOIN posts USING (sender)
GROUP BY sender, ring

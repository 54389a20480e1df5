WITH words AS (
    SELECT DISTINCT seq, record_key, unnest(string_split(clean_text, ' ')) AS word
    FROM ${message_verdicts}
    WHERE reason LIKE 'forbidden:%'
), triggers AS (
    SELECT *, count(*) OVER (PARTITION BY seq) AS causes, unnest(['HACK', 'SPAM', 'XXX']) AS term
    FROM words
    WHERE regexp_matches(word, 'HACK|SPAM|XXX')
)
SELECT term, word, count(*) AS messages, count(DISTINCT record_key) AS senders,
    count(*) FILTER (causes = 1) AS sole_cause
FROM triggers
WHERE contains(word, term)
GROUP BY term, word

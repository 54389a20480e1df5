SELECT word, count(*) AS occurrences, count(DISTINCT seq) AS messages
FROM (SELECT seq, unnest(string_split(clean_text, ' ')) AS word FROM ${message_verdicts} WHERE reason IS NULL)
GROUP BY word

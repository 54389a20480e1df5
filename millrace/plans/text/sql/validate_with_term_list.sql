WITH terms AS (
    SELECT term_rank, clean_text AS term
    FROM blocked_terms JOIN ${cleaned_values} ON original = term
    WHERE clean_text <> ''
), texts AS (
    SELECT seq, clean_text, if(reason IN ('empty', 'too_long'), reason, NULL) AS fault FROM ${message_verdicts}
)
SELECT seq, coalesce(fault, if(count(term) > 0, 'forbidden', NULL)) AS reason,
    min(terms.term_rank) AS term_rank, arg_min(term, terms.term_rank) AS matched_term
FROM texts LEFT JOIN terms ON fault IS NULL AND contains(clean_text, term)
GROUP BY seq, fault

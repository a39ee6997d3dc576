-- uses: ticket_text_normalized
-- DuckDB's \b knows only ASCII. So for plain terms each word is fenced by a tab and a line feed, which
-- normalised text cannot hold, and for expressions other word characters are masked by an underscore.
-- Plain terms are taken to begin and end with a word character, and expressions to be ASCII.
WITH texts AS (
    SELECT ticket_id, field, text, regexp_replace(text, '[\pL\pN_]+', chr(9) || '\0' || chr(10), 'g') AS fenced,
           regexp_replace(text, '[^\PL[:ascii:]]|[^\PN[:ascii:]]', '_', 'g') AS masked
    FROM ticket_text_normalized UNPIVOT (text FOR field IN (subject_norm, body_norm))
), found AS (
    SELECT ticket_id, field, term_id, topic, polarity,
           len(string_split(fenced, regexp_replace(term, '[\pL\pN_]+', chr(9) || '\0' || chr(10), 'g'))) - 1 AS hits,
           polarity = 'positive' AND hits > 0 AND regexp_matches(
               replace(text, ' ' || term, ' ' || chr(9) || term),
               '(^|[^\pL\pN_])(not|no|can''t|cannot|unable|isn''t|doesn''t|won''t) (\t?[\pL\pN_]+ ){0,2}\t') AS negated
    FROM texts
    JOIN topic_lexicon ON NOT is_regex AND contains(text, term)
    UNION ALL
    SELECT ticket_id, field, term_id, topic, polarity, len(regexp_extract_all(masked, '(?i)' || term)), false
    FROM texts
    JOIN (FROM topic_lexicon WHERE is_regex) ON regexp_matches(masked, '(?i)' || term)
)
SELECT ticket_id, term_id, topic, polarity,
       sum(if(field = 'subject_norm', hits, 0))::INT AS subject_hits,
       sum(if(field = 'body_norm', hits, 0))::INT AS body_hits,
       bool_or(field = 'subject_norm' AND negated) AS subject_negated,
       bool_or(field = 'body_norm' AND negated) AS body_negated
FROM found
WHERE hits > 0
GROUP BY ALL

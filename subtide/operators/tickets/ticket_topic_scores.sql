-- uses: ticket_keyword_hits
WITH joined AS (
    SELECT *, regexp_replace(trim(subject_norm || ' ' || body_norm), '[^\PL[:ascii:]]|[^\PN[:ascii:]]', '_', 'g')
               AS text
    FROM ticket_text_normalized
), generic_help AS (
    SELECT DISTINCT ticket_id
    FROM (FROM joined WHERE regexp_matches(text, '\bhelp\b'))
    JOIN (FROM topic_lexicon WHERE is_regex AND topic = 'Technical Issue' AND polarity = 'positive')
        ON regexp_matches(text, '(?i)' || term)
    WHERE NOT regexp_matches(text, replace('\b(help( needed)?( \w+){0,4} CUE|CUE( \w+){0,4} help)\b', 'CUE',
        '(how to|how do i|tutorial|guide|best practice|example|configure|setup|set up)'))
), grid AS (
    SELECT ticket_id, subject_weight, body_weight,
           unnest(['Billing and Payment', 'Technical Issue', 'Product Usage', 'Account and Access', 'General Feedback'])
               AS topic
    FROM joined
), summed AS (
    SELECT ticket_id, topic,
           coalesce(sum(weight * (
               subject_hits * if(subject_negated, -0.5, 1) * subject_weight * if(topic = 'Technical Issue', 1.4, 1)
               + body_hits * if(body_negated, -0.5, 1) * body_weight)) FILTER (polarity = 'positive'), 0) AS speaks_for,
           coalesce(sum(weight * (subject_hits * subject_weight + body_hits * body_weight))
               FILTER (polarity = 'negative'), 0) AS speaks_against
    FROM grid
    LEFT JOIN (ticket_keyword_hits JOIN topic_lexicon USING (term_id, topic, polarity)) USING (ticket_id, topic)
    GROUP BY ALL
)
SELECT ticket_id, topic,
       round(greatest(0, speaks_for * if(topic = 'Product Usage' AND ticket_id IN (FROM generic_help), 0.5, 1)
                         - speaks_against / 2), 6) AS score
FROM summed

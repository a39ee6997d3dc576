-- uses: topical_tickets
SELECT term_id, entry.topic, term, entry.polarity, count(ticket_id) AS tickets,
       count(*) FILTER (subject_negated OR body_negated) AS negated_tickets,
       count(*) FILTER (topical_tickets.topic = entry.topic) AS topic_tickets,
       topic_tickets / nullif(tickets, 0) AS topic_share
FROM topic_lexicon AS entry
LEFT JOIN ticket_keyword_hits USING (term_id)
LEFT JOIN topical_tickets USING (ticket_id)
GROUP BY term_id, entry.topic, term, entry.polarity

-- uses: ticket_heuristic_topics
SELECT support_tickets.*, if(has_match, predicted_topic, 'Unmatched') AS topic
FROM support_tickets
JOIN ticket_heuristic_topics USING (ticket_id)

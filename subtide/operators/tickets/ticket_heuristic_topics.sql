-- uses: ticket_topic_scores
WITH shares AS (
    SELECT *, coalesce(score / nullif(sum(score) OVER (PARTITION BY ticket_id), 0), 0.2) AS share,
           list_position(['Billing and Payment', 'Technical Issue', 'Product Usage', 'Account and Access',
                          'General Feedback'], topic) AS place
    FROM ticket_topic_scores
)
SELECT ticket_id, first(topic ORDER BY score DESC, place) AS predicted_topic, max(share) AS confidence,
       max(share) FILTER (place = 1) AS prob_billing_and_payment, max(share) FILTER (place = 2) AS prob_technical_issue,
       max(share) FILTER (place = 3) AS prob_product_usage, max(share) FILTER (place = 4) AS prob_account_and_access,
       max(share) FILTER (place = 5) AS prob_general_feedback, sum(score) > 0 AS has_match
FROM shares
GROUP BY ticket_id

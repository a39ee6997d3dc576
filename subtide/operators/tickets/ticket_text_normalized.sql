SELECT ticket_id,
       trim(regexp_replace(lower(coalesce(subject, '')), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS subject_norm,
       trim(regexp_replace(lower(coalesce(body, '')), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS body_norm,
       len(regexp_extract_all(subject_norm, '[^ ]+'))::INT AS subject_words,
       if(subject_words <= 2, 0.3, 0.4)::DOUBLE AS subject_weight, 1 - subject_weight AS body_weight
FROM support_tickets

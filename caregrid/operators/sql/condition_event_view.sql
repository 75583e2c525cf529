SELECT onset_date AS event_start, coalesce(strftime(resolved_date, '%Y-%m-%d'), 'Undergoing') AS event_end,
       patient_id, encounter_id, code,
       CASE WHEN strpos(description, '(') > 0 AND right(description, 1) = ')'
            THEN substring(description, 1, strpos(description, '(') - 1) END AS event_description,
       CASE WHEN strpos(description, '(') > 0 AND right(description, 1) = ')'
            THEN substring(description, strpos(description, '(') + 1, length(description) - strpos(description, '(') - 1) END AS event_type
FROM conditions

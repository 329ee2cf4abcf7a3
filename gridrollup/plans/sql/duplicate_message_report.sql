SELECT value, count(*) AS copies, timezone('UTC', min(sent_at)) AS first_sent_at,
       timezone('UTC', max(sent_at)) AS last_sent_at
FROM grid_messages
WHERE value IS NOT NULL AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
GROUP BY value HAVING count(*) >= 2

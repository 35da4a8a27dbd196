-- The last twenty messages of every session, oldest first.
WITH ranked AS (
    SELECT session_id, seq, message,
           row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT session_id, seq, message FROM chat_messages)
)
SELECT session_id, count(*) AS message_count, max(seq) AS last_seq, list(message ORDER BY seq) AS messages
FROM ranked WHERE rn <= 20
GROUP BY session_id

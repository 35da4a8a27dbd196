-- Assistant replies routed by session; messenger text cut to 3,997 characters plus '...'.
WITH replies AS (
    SELECT session_id, seq,
           CASE WHEN length(json_extract_string(message, '$.content')) > 0
                THEN json_extract_string(message, '$.content') ELSE '(no answer)' END AS txt
    FROM (SELECT DISTINCT session_id, seq, message FROM chat_messages)
    WHERE json_valid(message) AND json_extract_string(message, '$.type') = 'ai'
)
SELECT session_id, seq,
       CASE WHEN starts_with(session_id, 'tg_') THEN 'telegram' ELSE 'chat_ui' END AS source,
       CASE WHEN starts_with(session_id, 'tg_') THEN substr(session_id, 4) END AS chat_id,
       CASE WHEN starts_with(session_id, 'tg_') AND length(txt) > 4000 THEN substr(txt, 1, 3997) || '...'
            ELSE txt END AS text
FROM replies

-- Messenger updates as chat inputs: text, chat id, session id and source.
WITH parsed AS (
    SELECT update_id, received_at,
           CASE WHEN json_valid(body) AND json_type(body, '$.message.chat.id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                THEN json_extract_string(body, '$.message.chat.id') END AS chat,
           CASE WHEN json_valid(body) AND json_type(body, '$.message.text') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                THEN json_extract_string(body, '$.message.text') END AS txt
    FROM chat_updates
)
SELECT update_id, received_at, coalesce(chat, 'unknown') AS chat_id, 'tg_' || coalesce(chat, 'unknown') AS session_id,
       coalesce(txt, '') AS text, 'telegram' AS source
FROM parsed

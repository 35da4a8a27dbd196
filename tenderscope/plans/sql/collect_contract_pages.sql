-- Contracts the pages add: first version per unseen reg_num by fetch time, skip and position.
WITH arrays AS (
    SELECT region_code, month_start, skip, fetched_at, status_code, body
    FROM contract_pages
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), elements AS (
    SELECT region_code, month_start, skip, fetched_at, status_code, pos AS position,
           json_extract(body, '$[' || pos || ']') AS el
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS pos FROM arrays)
), typed AS (
    SELECT left(CASE WHEN json_type(el, '$.reg_num') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.reg_num') END, 50) AS reg_num,
           left(nullif(CASE WHEN json_type(el, '$.purchase_number') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.purchase_number') END, ''), 50) AS purchase_number,
           left(nullif(CASE WHEN json_type(el, '$.plan_number') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.plan_number') END, ''), 50) AS plan_number,
           left(nullif(CASE WHEN json_type(el, '$.position_number') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.position_number') END, ''), 50) AS position_number,
           CASE WHEN json_type(el, '$.subject') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.subject') END AS subject,
           CASE WHEN json_type(el, '$.price') = 'VARCHAR' THEN round(TRY_CAST(trim(json_extract_string(el, '$.price')) AS DECIMAL(38, 10)), 2)
                WHEN json_type(el, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN round(TRY_CAST(json_extract_string(el, '$.price') AS DECIMAL(38, 10)), 2)
           END::DECIMAL(20, 2) AS price,
           left(coalesce(CASE WHEN json_type(el, '$.currency_code') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.currency_code') END, 'RUB'), 10) AS currency_code,
           left(coalesce(CASE WHEN json_type(el, '$.stage') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.stage') END, ''), 10) AS stage,
           left(nullif(CASE WHEN json_type(el, '$.customer') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.customer') END, ''), 12) AS customer,
           CASE WHEN json_type(el, '$.suppliers') = 'ARRAY' THEN CAST(json_extract_string(el, '$.suppliers[*]') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END AS suppliers,
           CASE WHEN json_type(el, '$.ktru') = 'ARRAY' THEN CAST(json_extract_string(el, '$.ktru[*]') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END AS ktru,
           CASE WHEN json_type(el, '$.okpd2') = 'ARRAY' THEN CAST(json_extract_string(el, '$.okpd2[*]') AS VARCHAR[]) ELSE CAST([] AS VARCHAR[]) END AS okpd2,
           CASE WHEN json_type(el, '$.region') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(el, '$.region')) AS INTEGER)
                WHEN json_type(el, '$.region') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(el, '$.region') AS INTEGER)
           END AS region_code,
           (CASE WHEN regexp_matches(trim(CASE WHEN json_type(el, '$.published_at') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.published_at') END), '[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(trim(CASE WHEN json_type(el, '$.published_at') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.published_at') END) AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(trim(CASE WHEN json_type(el, '$.published_at') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(el, '$.published_at') END) AS TIMESTAMP)) END) AS published_at,
           fetched_at, skip, CAST(position AS INTEGER) AS position
    FROM elements
    WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.reg_num') IS NOT NULL AND json_type(el, '$.reg_num') <> 'NULL'
)
SELECT reg_num, purchase_number, price, currency_code, stage, customer, suppliers, ktru, okpd2, region_code, published_at
FROM typed
WHERE reg_num NOT IN (SELECT reg_num FROM contracts)
QUALIFY row_number() OVER (PARTITION BY reg_num ORDER BY fetched_at, skip, position) = 1

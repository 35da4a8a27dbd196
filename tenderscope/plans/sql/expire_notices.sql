-- Tracked notices whose deadline is strictly before as_of, any status.
SELECT purchase_number, collecting_end, status
FROM active_purchases
WHERE collecting_end < TIMESTAMPTZ '2026-03-01 00:00:00+00'

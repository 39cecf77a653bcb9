-- Evaluations from accepted edits, freezing the pool in force at the winning edit.
WITH ok AS (
  SELECT * FROM review_edits
  WHERE month BETWEEN 1 AND 12 AND staff_id IN (SELECT staff_id FROM staff)),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY staff_id, year, month ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM ok) WHERE rn = 1),
frozen AS (
  SELECT w.edit_id, p.billed_pallets,
         row_number() OVER (PARTITION BY w.edit_id ORDER BY p.edited_at DESC, p.edit_id DESC) AS rn
  FROM win w JOIN pool_edits p ON p.year = w.year AND p.month = w.month AND p.edited_at <= w.edited_at)
SELECT w.staff_id, w.year, w.month,
       coalesce(w.attainment, 1.00)::DECIMAL(3,2) AS attainment,
       coalesce(w.discount, 0)::DECIMAL(12,2) AS discount,
       coalesce(w.gift_eligible, true) AS gift_eligible,
       coalesce(a.billed_pallets * CASE WHEN a.billed_pallets <= 15000 THEN 75 WHEN a.billed_pallets <= 25000 THEN 85
                                        WHEN a.billed_pallets <= 30000 THEN 115 ELSE 125 END, 0)::DECIMAL(12,2) AS pool_applied,
       coalesce(w.gift_amount, 0)::DECIMAL(12,2) AS gift_applied,
       w.edited_at AS updated_at
FROM win w LEFT JOIN (SELECT * FROM frozen WHERE rn = 1) a ON a.edit_id = w.edit_id

-- One pool per edited month: latest billed pallets, flat tier rate and pool.
SELECT year, month, billed_pallets, rate::DECIMAL(6,0) AS pallet_rate,
       (billed_pallets * rate)::DECIMAL(12,0) AS pool, edited_at AS updated_at
FROM (
  SELECT *, CASE WHEN billed_pallets IS NULL THEN NULL WHEN billed_pallets <= 15000 THEN 75
                 WHEN billed_pallets <= 25000 THEN 85 WHEN billed_pallets <= 30000 THEN 115 ELSE 125 END AS rate,
         row_number() OVER (PARTITION BY year, month ORDER BY edited_at DESC, edit_id DESC) AS rn
  FROM pool_edits)
WHERE rn = 1

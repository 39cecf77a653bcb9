-- Dedup keys holding two or more distinct non-NULL products.
SELECT kind, lpn, from_loc, to_loc, username, moved_at,
       count(DISTINCT product)::BIGINT AS products, count(*)::BIGINT AS rows
FROM (SELECT 'box' AS kind, lpn, from_loc, to_loc, username, moved_at, product FROM box_scans
      UNION ALL SELECT 'dest', lpn, from_loc, to_loc, username, moved_at, product FROM dest_scans)
WHERE from_loc IS NOT NULL AND to_loc IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT product) >= 2

-- Stored box moves: first row of each fully non-NULL dedup key by arrival, all NULL-key rows.
SELECT lpn, product, owner, to_loc, from_loc, moved_at, username, qa_mark, load_week,
       file_name, line_no, loaded_at,
       hour(moved_at) <= 18 AS in_shift,
       coalesce(to_loc <> from_loc AND from_loc <> '0', false) AS is_valid,
       CAST(moved_at AS DATE) AS day
FROM (
  SELECT *,
         CASE WHEN lpn IS NULL OR from_loc IS NULL OR to_loc IS NULL OR username IS NULL OR moved_at IS NULL
              THEN 1
              ELSE row_number() OVER (PARTITION BY lpn, from_loc, to_loc, username, moved_at
                                      ORDER BY loaded_at, file_name, line_no) END AS rn
  FROM box_scans)
WHERE rn = 1

-- The note of each day after its latest edit; deleted notes are absent.
SELECT day, note, author, edited_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY edited_at DESC, edit_id DESC) AS rn
  FROM note_edits)
WHERE rn = 1 AND note IS NOT NULL

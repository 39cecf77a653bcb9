-- Stored scans of both kinds inside the shift with a real change of location.
SELECT 'box' AS kind, file_name, line_no, loaded_at, lpn, from_loc, to_loc, moved_at,
       upper(username) AS username, day
FROM stored_box WHERE in_shift AND is_valid
UNION ALL
SELECT 'dest', file_name, line_no, loaded_at, lpn, from_loc, to_loc, moved_at,
       upper(username), day
FROM stored_dest WHERE in_shift AND is_valid

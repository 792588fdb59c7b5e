-- Member rows of each archive's most recent landing.
SELECT member_id, archive_path, member_path, parent_member, depth, is_dir, size_bytes, landed_at
FROM landing_files l
WHERE landed_at = (SELECT max(landed_at) FROM landing_files m WHERE m.archive_path = l.archive_path)

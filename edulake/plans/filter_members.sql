-- Members that are files ending in '.CSV' exactly, from every landing.
SELECT member_id, archive_path, member_path, parent_member, depth
FROM landing_files
WHERE NOT is_dir AND suffix(member_path, '.CSV')

-- uses: named_reports
WITH RECURSIVE members AS (
    SELECT file_id, []::VARCHAR[] AS keys, doc AS value FROM named_reports WHERE doc IS NOT NULL
    UNION ALL
    SELECT file_id,
        keys || [if(keys[-1] IN ('numeric_features', 'categorical_features', 'proportion_shifts'), '*', member.key)],
        member.value
    FROM members, json_each(members.value) AS member
    WHERE json_type(members.value) = 'OBJECT'
), files AS (
    SELECT file_id, kind, modified_at, if(bool_or(keys = if(
        kind = 'drift', ['numeric_features', '*', 'ks_included_in_overall'], ['run_metadata', 'alert_cooldown_minutes']
    )), 'newer', 'older') AS report_version
    FROM named_reports JOIN members USING (file_id) GROUP BY ALL
), sizes AS (
    SELECT kind, report_version, count(*) AS size FROM files GROUP BY ALL
), shown AS (
    SELECT DISTINCT file_id, array_to_string(keys, '.') AS key_path, CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM members WHERE len(keys) > 0
)
SELECT kind, report_version, key_path, json_type, count(*) AS n_files, count(*) / any_value(size) AS file_share,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM shown JOIN files USING (file_id) JOIN sizes USING (kind, report_version)
GROUP BY ALL

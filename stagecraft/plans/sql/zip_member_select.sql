WITH q AS (
    SELECT archive, member_name, position
    FROM zip_members
    WHERE lower(member_name) LIKE '%.csv' AND NOT starts_with(member_name, '__MACOSX')
)
SELECT archive, member_name, position,
       position = min(position) OVER (PARTITION BY archive) AS is_first
FROM q

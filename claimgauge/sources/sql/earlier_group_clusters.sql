WITH undone AS (
    FROM tier_edits
    WHERE edited_at >= DATE '2023-06-15' AND group_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY edited_at, edit_id) = 1
)
SELECT * FROM group_clusters ANTI JOIN undone USING (group_id)
UNION ALL
SELECT group_id, old_cluster_title
FROM undone
WHERE action IS DISTINCT FROM 'insert'

WITH undone AS (
    FROM holding_edits
    WHERE edited_at >= DATE '2023-06-15' AND holding_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY holding_id ORDER BY edited_at, edit_id) = 1
)
SELECT * FROM holdings ANTI JOIN undone USING (holding_id)
UNION ALL
SELECT holding_id, old_exclude_from_all, old_partnership, old_holding_size
FROM undone
WHERE action IS DISTINCT FROM 'insert'

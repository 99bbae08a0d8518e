WITH undone AS (
    FROM tier_edits
    WHERE edited_at >= DATE '2023-06-15' AND clinic_id IS NOT NULL AND pricelist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clinic_id, pricelist_id ORDER BY edited_at, edit_id) = 1
)
SELECT * FROM pricelist_groups ANTI JOIN undone USING (clinic_id, pricelist_id)
UNION ALL
SELECT clinic_id, pricelist_id, old_group_id
FROM undone
WHERE action IS DISTINCT FROM 'insert'

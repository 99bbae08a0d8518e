WITH undone AS (
    FROM patient_edits
    WHERE edited_at >= DATE '2023-06-15' AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY edited_at, edit_id) = 1
)
SELECT * FROM patients ANTI JOIN undone USING (patient_id)
UNION ALL
SELECT patient_id, old_address, old_priority, old_birth_date
FROM undone
WHERE action IS DISTINCT FROM 'insert'

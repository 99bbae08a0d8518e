-- uses: dated_claims
WITH RECURSIVE marks AS (
    SELECT clinic_id, 'title ' || clinic_title AS mark FROM claims WHERE clinic_title <> ''
    UNION
    SELECT clinic_id, 'group ' || group_id FROM pricelist_groups WHERE group_id <> ''
),
links AS (
    SELECT DISTINCT a.clinic_id, b.clinic_id AS neighbour
    FROM marks a
    JOIN marks b ON a.mark = b.mark AND a.clinic_id <> b.clinic_id
),
reached (clinic_id, other) AS (
    SELECT DISTINCT clinic_id, clinic_id
    FROM (SELECT clinic_id FROM claims UNION SELECT clinic_id FROM pricelist_groups)
    WHERE clinic_id IS NOT NULL
    UNION
    SELECT r.clinic_id, l.neighbour FROM reached r JOIN links l ON l.clinic_id = r.other
),
networks AS (
    SELECT clinic_id, min(other) AS network_id, count(*) AS clinic_count FROM reached GROUP BY ALL
)
SELECT *, loss::DOUBLE / pairs AS avg_bill, loss::DOUBLE / patient_count AS network_avg_bill
FROM (
    SELECT
        network_id, service_year, clinic_count,
        count(DISTINCT (patient_id, clinic_id)) AS pairs,
        count(DISTINCT [patient_id]) AS patient_count,
        coalesce(sum(loss), 0)::DECIMAL(28, 2) AS loss
    FROM dated_claims
    JOIN networks USING (clinic_id)
    WHERE service_year IS NOT NULL
    GROUP BY ALL
)

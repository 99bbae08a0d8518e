-- The address fragments of region groups 1 to 3 (% is any text); the lowest code that matches wins.
WITH fragments (code, fragment) AS (
    SELECT 1, unnest(['москва', 'московская обл', 'мо,', 'мо '])
    UNION ALL
    SELECT 2, unnest(['санкт-п', 'санкт п', ' спб', 'ленинградская обл'])
    UNION ALL
    SELECT 3, unnest([
        'новосибирск', 'свердловская', 'екатеринбург', 'татарстан', 'нижегородская', 'нижний%новгород',
        'челябинск', 'самар', 'башкортостан', 'ростов', 'омск', 'красноярск', 'воронеж', 'перм', 'волгоград'
    ])
)
SELECT i.patient_id, i.company_id, coalesce(min(f.code), 4) AS region
FROM (SELECT DISTINCT patient_id, company_id FROM claims) i
LEFT JOIN patients p USING (patient_id)
LEFT JOIN companies e USING (company_id)
LEFT JOIN fragments f ON lower(coalesce(p.address, e.address)) LIKE '%' || f.fragment || '%'
GROUP BY ALL

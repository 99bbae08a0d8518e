-- One row per table, holding [non-null values, distinct values] for each of its columns.
WITH profiles AS (
    SELECT 'claims' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM claims
    UNION ALL BY NAME
    SELECT 'registries' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM registries
    UNION ALL BY NAME
    SELECT 'patients' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM patients
    UNION ALL BY NAME
    SELECT 'companies' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM companies
    UNION ALL BY NAME
    SELECT 'holdings' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM holdings
    UNION ALL BY NAME
    SELECT 'clinic_sites' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM clinic_sites
    UNION ALL BY NAME
    SELECT 'cities' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM cities
    UNION ALL BY NAME
    SELECT 'regions' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM regions
    UNION ALL BY NAME
    SELECT 'record_services' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM record_services
    UNION ALL BY NAME
    SELECT 'pricelist_groups' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM pricelist_groups
    UNION ALL BY NAME
    SELECT 'group_clusters' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM group_clusters
    UNION ALL BY NAME
    SELECT 'service_tree' AS table_name, count(*) AS row_count, [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM service_tree
)
SELECT
    table_name, column_name, row_count,
    row_count - counts[1] AS null_count,
    counts[2] AS distinct_count,
    counts[2] = row_count AS is_key
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE counts)

-- Every report month with each of the twelve service months that it covers.
SELECT month::DATE AS report_month, (month - to_months(unnest(range(12))::INT))::DATE AS service_month
FROM generate_series(DATE '2020-12-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS reports (month)

-- uses: dated_claims, report_calendar
-- Every claim under each report month that covers it.
SELECT * FROM dated_claims JOIN report_calendar USING (service_month)

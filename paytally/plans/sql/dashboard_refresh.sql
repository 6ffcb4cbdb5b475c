SELECT *
FROM report_kpis

SELECT *
FROM ${kpi_daily_revenue}

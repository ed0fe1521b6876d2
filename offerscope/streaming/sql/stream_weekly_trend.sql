SELECT * FROM ${dashboard/kpi_weekly_trend}

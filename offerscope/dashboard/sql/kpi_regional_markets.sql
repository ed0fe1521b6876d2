SELECT department, nb_offres FROM ${dashboard/kpi_geo}
WHERE department NOT IN ('75', '77', '78', '91', '92', '93', '94', '95')
ORDER BY nb_offres DESC, department LIMIT 3

"""Gold layer: the star schema and the KPI tables on top of it."""

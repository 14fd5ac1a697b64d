-- Merging must end where rebuilding does.
SELECT * FROM ${files_to_kpis_incremental_run}

"""Silver layer: clean and deduplicate raw data to the latest record per business key."""

SELECT * EXCLUDE (outcome, date_before)
FROM ${merged_orders}

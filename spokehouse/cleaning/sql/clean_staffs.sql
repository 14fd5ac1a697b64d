SELECT staff_id, email, phone, active, store_id, manager_id, ingested_at,
    concat_ws(' ', first_name, last_name) AS full_name
FROM ${latest_staffs}

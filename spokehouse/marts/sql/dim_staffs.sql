SELECT staff_id, full_name, manager_id, store_id, email
FROM ${clean_staffs}

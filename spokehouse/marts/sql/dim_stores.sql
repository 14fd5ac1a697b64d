SELECT store_id, store_name, city, state, street, zip_code, phone, email
FROM ${clean_stores}

-- The typed records in the customers folder.
SELECT
    cell['customer_id']::BIGINT AS customer_id,
    cell['first_name'] AS first_name,
    cell['last_name'] AS last_name,
    cell['email'] AS email,
    cell['phone'] AS phone,
    cell['city'] AS city,
    cell['state'] AS state,
    cell['zip_code'] AS zip_code,
    file_name,
    landed_at AS ingested_at
FROM ${landed_records}
WHERE entity = 'customers'

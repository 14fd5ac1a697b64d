-- The typed records in the products folder.
SELECT
    cell['product_id']::BIGINT AS product_id,
    cell['product_name'] AS product_name,
    cell['brand_id']::BIGINT AS brand_id,
    cell['category_id']::BIGINT AS category_id,
    cell['model_year']::INTEGER AS model_year,
    cell['list_price']::DOUBLE AS list_price,
    file_name,
    landed_at AS ingested_at
FROM ${landed_records}
WHERE entity = 'products'

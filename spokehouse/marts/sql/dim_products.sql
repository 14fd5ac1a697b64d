SELECT p.product_id, p.product_name, p.brand_id, b.brand_name, p.category_id, c.category_name, p.model_year, p.list_price
FROM ${clean_products} p
LEFT JOIN ${clean_brands} b ON b.brand_id = p.brand_id
LEFT JOIN ${clean_categories} c ON c.category_id = p.category_id

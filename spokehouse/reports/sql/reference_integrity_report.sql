WITH pointers (relation, id, known) AS (
    SELECT 'products.brand_id', brand_id, brand_id IN (SELECT brand_id FROM raw_brands) FROM ${clean_products}
    UNION ALL
    SELECT 'products.category_id', category_id, category_id IN (SELECT category_id FROM raw_categories) FROM ${clean_products}
    UNION ALL
    SELECT 'staffs.store_id', store_id, store_id IN (SELECT store_id FROM raw_stores) FROM ${clean_staffs}
    UNION ALL
    SELECT 'staffs.manager_id', manager_id, manager_id IN (SELECT staff_id FROM raw_staffs) FROM ${clean_staffs}
    UNION ALL
    SELECT 'orders.customer_id', customer_id, customer_id IN (SELECT customer_id FROM raw_customers) FROM ${clean_orders}
    UNION ALL
    SELECT 'orders.store_id', store_id, store_id IN (SELECT store_id FROM raw_stores) FROM ${clean_orders}
    UNION ALL
    SELECT 'orders.staff_id', staff_id, staff_id IN (SELECT staff_id FROM raw_staffs) FROM ${clean_orders}
    UNION ALL
    SELECT 'order_items.order_id', order_id, order_id IN (SELECT order_id FROM raw_orders) FROM ${clean_order_items}
    UNION ALL
    SELECT 'order_items.product_id', product_id, product_id IN (SELECT product_id FROM raw_products) FROM ${clean_order_items}
    UNION ALL
    SELECT 'stocks.store_id', store_id, store_id IN (SELECT store_id FROM raw_stores) FROM ${clean_stocks}
    UNION ALL
    SELECT 'stocks.product_id', product_id, product_id IN (SELECT product_id FROM raw_products) FROM ${clean_stocks}
)
SELECT relation,
    count(*) AS row_count,
    count(*) - count(id) AS null_count,
    count(id) FILTER (known IS NOT TRUE) AS orphan_count,
    count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_key_count
FROM pointers
GROUP BY 1

-- The landed records take the place of the raw tables: first all, then those of the files that stay.
WITH all_orders AS ${landed_orders},
all_order_items AS ${landed_order_items},
all_products AS ${landed_products},
all_customers AS ${landed_customers},
staying AS (SELECT entity, file_name FROM ${ingest_header_check} WHERE verdict IN ('ok', 'case_only')),
earlier AS (
    WITH raw_orders AS (FROM all_orders),
    raw_order_items AS (FROM all_order_items),
    raw_products AS (FROM all_products),
    raw_customers AS (FROM all_customers)
    FROM ${customer_ltv}
),
later AS (
    WITH raw_orders AS (FROM all_orders SEMI JOIN (FROM staying WHERE entity = 'orders') USING (file_name)),
    raw_order_items AS (FROM all_order_items SEMI JOIN (FROM staying WHERE entity = 'order_items') USING (file_name)),
    raw_products AS (FROM all_products SEMI JOIN (FROM staying WHERE entity = 'products') USING (file_name)),
    raw_customers AS (FROM all_customers SEMI JOIN (FROM staying WHERE entity = 'customers') USING (file_name))
    FROM ${customer_ltv}
)
SELECT coalesce(earlier.customer_id, later.customer_id) AS customer_id,
    earlier.purchase_count AS orders_before, earlier.total_revenue AS revenue_before, earlier.email AS email_before,
    later.purchase_count AS orders_after, later.total_revenue AS revenue_after, later.email AS email_after
FROM earlier
FULL JOIN later ON earlier.customer_id IS NOT DISTINCT FROM later.customer_id

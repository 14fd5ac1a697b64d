SELECT 'product_price_defaulted' AS rule_name, count(*) AS checked_count,
    count(*) FILTER (list_price IS NULL OR isnan(list_price)) AS hit_count
FROM ${latest_products}
UNION ALL
SELECT 'order_date_unreadable', count(*), count(order_date) - (SELECT count(order_date) FROM ${clean_orders})
FROM ${latest_orders}
UNION ALL
SELECT 'customer_email_without_domain', count(*), count(*) FILTER (NOT regexp_matches(email, '^[^@]*@[^@]'))
FROM ${latest_customers}
UNION ALL
SELECT 'customer_name_incomplete', count(*), count(*) FILTER (first_name IS NULL OR last_name IS NULL)
FROM ${latest_customers}
UNION ALL
SELECT 'staff_name_incomplete', count(*), count(*) FILTER (first_name IS NULL OR last_name IS NULL)
FROM ${latest_staffs}

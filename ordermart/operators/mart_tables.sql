-- The mart's landing, dimension and fact tables as DuckDB CTEs over the raw
-- feeds order_lines, customer_sheet and product_catalog. Used by the tests as
-- an independent statement of what the Spark jobs compute; report queries
-- append their final SELECT to these CTEs.
WITH landed_orders AS (
    SELECT row_id, trim(order_id, ' ') AS order_id, trim(order_date, ' ') AS order_date,
           trim(ship_date, ' ') AS ship_date, trim(ship_mode, ' ') AS ship_mode,
           trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
           quantity, price, discount, profit, feed_file, landed_at
    FROM order_lines
),
landed_customers AS (
    SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
           email, phone, address, trim(country, ' ') AS country, city, state,
           trim(segment, ' ') AS segment, trim(region, ' ') AS region,
           trim(postal_code, ' ') AS postal_code, workbook, sheet_row
    FROM customer_sheet
),
landed_products AS (
    SELECT trim(product_id, ' ') AS product_id, trim(category, ' ') AS category,
           trim(sub_category, ' ') AS sub_category, trim(product_name, ' ') AS product_name, state,
           CASE WHEN regexp_full_match(trim(unit_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(unit_price, ' ') AS DOUBLE) END AS unit_price
    FROM product_catalog
),
customer_survivors AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
            customer_name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
            address ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
            state ASC NULLS LAST, segment ASC NULLS LAST, region ASC NULLS LAST,
            postal_code ASC NULLS LAST) AS rn
        FROM landed_customers WHERE customer_id IS NOT NULL AND customer_id <> ''
    ) WHERE rn = 1
),
dim_customers AS (
    SELECT customer_id, customer_name, country, segment, region FROM customer_survivors
),
dim_customers_contact AS (
    SELECT customer_id, replace(trim(email, ' '), '#ERROR!', '') AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone, trim(address, ' ') AS address,
           trim(city, ' ') AS city, trim(state, ' ') AS state, trim(postal_code, ' ') AS postal_code
    FROM customer_survivors
),
dim_products_details AS (
    SELECT product_id, product_name, category, sub_category, unit_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
            category ASC NULLS LAST, sub_category ASC NULLS LAST, product_name ASC NULLS LAST,
            state ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
        FROM landed_products WHERE product_id IS NOT NULL AND product_id <> ''
    ) WHERE rn = 1
),
typed_orders AS (
    SELECT row_id, order_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date,
           ship_mode, customer_id, product_id, TRY_CAST(quantity AS INTEGER) AS quantity,
           price, discount, round(profit::DECIMAL(28,6), 2)::DOUBLE AS profit
    FROM landed_orders
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
),
fact_orders AS (
    SELECT o.order_id, o.order_date, o.ship_date, o.ship_mode, o.customer_id,
           c.customer_name, c.country, c.segment, c.region,
           k.email, k.phone, k.address, k.city, k.state, k.postal_code,
           o.product_id, p.product_name, p.category, p.sub_category, p.unit_price,
           o.quantity, o.price, o.discount, o.profit
    FROM typed_orders o
    LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
    LEFT JOIN dim_customers_contact k ON o.customer_id = k.customer_id
    LEFT JOIN dim_products_details p ON o.product_id = p.product_id
),
fact_profit_summary AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, category, sub_category, customer_id,
           sum(profit::DECIMAL(28,2))::DOUBLE AS total_profit
    FROM fact_orders GROUP BY ALL
)

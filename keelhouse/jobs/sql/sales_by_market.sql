WITH sales AS (
  WITH cur_orders AS (
    SELECT order_id, customer_id, order_date, status, _source_file, _ingestion_timestamp, _pipeline_run_id
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                   customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
                   _source_file DESC NULLS LAST) AS rn
      FROM (SELECT order_id, customer_id, order_date, lower(trim(status, ' ')) AS status,
                   _source_file, _ingestion_timestamp, _pipeline_run_id
            FROM raw_orders) s
    ) t
    WHERE rn = 1
  ),
  cur_items AS (
    SELECT order_item_id, order_id, product_id, quantity, unit_price,
           _source_file, _ingestion_timestamp, _pipeline_run_id
    FROM (
      SELECT *, row_number() OVER (
          PARTITION BY order_item_id
          ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                   order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                   unit_price DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
      FROM raw_order_items
    ) t
    WHERE rn = 1
  ),
  fact AS (
    SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.status,
           i.quantity, i.unit_price,
           CAST(CAST(i.quantity AS DECIMAL(20,0)) * i.unit_price AS DECIMAL(31,2)) AS sales_amount,
           greatest(i._ingestion_timestamp, o._ingestion_timestamp) AS _ingestion_timestamp
    FROM cur_items i JOIN cur_orders o ON i.order_id = o.order_id
  )
  SELECT order_item_id, order_id, customer_id, product_id, order_date, status, quantity, unit_price, sales_amount FROM fact
),
customers AS (
  SELECT customer_id, first_name, last_name, email, country, created_at
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                 country DESC NULLS LAST, created_at DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM (SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
                 lower(trim(email, ' ')) AS email, trim(country, ' ') AS country, created_at,
                 _source_file, _ingestion_timestamp, _pipeline_run_id
          FROM raw_customers) s
  ) t
  WHERE rn = 1
),
products AS (
  SELECT product_id, product_name, category, price
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _pipeline_run_id DESC NULLS LAST,
                 product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
                 _source_file DESC NULLS LAST) AS rn
    FROM (SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
                 price, _source_file, _ingestion_timestamp, _pipeline_run_id
          FROM raw_products) s
  ) t
  WHERE rn = 1
),
marked AS (
  SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, c.country, p.category, s.order_id, s.quantity, s.sales_amount
  FROM sales s LEFT JOIN customers c ON c.customer_id = s.customer_id LEFT JOIN products p ON p.product_id = s.product_id
  WHERE s.status = 'completed'
)
SELECT 3 AS level, month, country, category, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount
FROM marked GROUP BY month, country, category
UNION ALL
SELECT 2 AS level, month, country, NULL, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount
FROM marked GROUP BY month, country
UNION ALL
SELECT 1 AS level, month, NULL, NULL, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount
FROM marked GROUP BY month
UNION ALL
SELECT 0 AS level, NULL, NULL, NULL, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount
FROM marked HAVING count(*) > 0

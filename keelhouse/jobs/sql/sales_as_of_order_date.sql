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
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingestion_timestamp NULLS FIRST, _pipeline_run_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST, created_at NULLS FIRST, _source_file NULLS FIRST) AS version
  FROM (SELECT DISTINCT * FROM (
    SELECT customer_id,
           trim(first_name, ' ') AS first_name,
           trim(last_name, ' ') AS last_name,
           lower(trim(email, ' ')) AS email,
           trim(country, ' ') AS country,
           created_at, _source_file, _ingestion_timestamp, _pipeline_run_id
    FROM raw_customers
  )) WHERE customer_id IS NOT NULL
),
products AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _ingestion_timestamp NULLS FIRST, _pipeline_run_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST, _source_file NULLS FIRST) AS version
  FROM (SELECT DISTINCT * FROM (
    SELECT product_id,
           trim(product_name, ' ') AS product_name,
           trim(category, ' ') AS category,
           price, _source_file, _ingestion_timestamp, _pipeline_run_id
    FROM raw_products
  )) WHERE product_id IS NOT NULL
),
customer_then AS (
  SELECT s.customer_id, s.order_date, max(CASE WHEN CAST(v._ingestion_timestamp AS DATE) <= s.order_date THEN v.version ELSE 1 END) AS version
  FROM (SELECT DISTINCT customer_id, order_date FROM sales WHERE order_date IS NOT NULL) s JOIN customers v USING (customer_id)
  GROUP BY ALL
),
product_then AS (
  SELECT s.product_id, s.order_date, max(CASE WHEN CAST(v._ingestion_timestamp AS DATE) <= s.order_date THEN v.version ELSE 1 END) AS version
  FROM (SELECT DISTINCT product_id, order_date FROM sales WHERE order_date IS NOT NULL) s JOIN products v USING (product_id)
  GROUP BY ALL
)
SELECT s.order_item_id, s.customer_id, s.product_id, s.order_date, s.sales_amount,
       c.version AS customer_version, c.country, p.version AS product_version, p.category, p.price AS list_price
FROM sales s
LEFT JOIN customer_then ct ON ct.customer_id = s.customer_id AND ct.order_date = s.order_date
LEFT JOIN customers c ON c.customer_id = ct.customer_id AND c.version = ct.version
LEFT JOIN product_then pt ON pt.product_id = s.product_id AND pt.order_date = s.order_date
LEFT JOIN products p ON p.product_id = pt.product_id AND p.version = pt.version

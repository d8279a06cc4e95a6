SELECT DISTINCT status FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled', 'pending')

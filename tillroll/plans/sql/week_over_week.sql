, agg AS (
    SELECT batch_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           CAST(sum(quantity) AS BIGINT) AS quantity, sum(CAST(total_amount AS DECIMAL(38,6))) AS s
    FROM clean_transactions GROUP BY batch_id
), trend AS (
    SELECT batch_id, orders, customers, quantity, CAST(round(s, 2) * 100 AS HUGEINT) AS cents,
           ((2 * CAST(s * 1000000 AS HUGEINT) * 100 + orders * 1000000) // (2 * orders * 1000000)) / 100.0
               AS avg_order_value
    FROM agg
), prev AS (
    SELECT *, lag(orders) OVER w AS p_orders, lag(customers) OVER w AS p_customers,
           lag(quantity) OVER w AS p_quantity, lag(cents) OVER w AS p_cents
    FROM trend WINDOW w AS (ORDER BY batch_id)
)
SELECT batch_id,
       orders, CASE WHEN p_orders > 0 THEN sign(orders - p_orders)
           * ((2 * abs(orders - p_orders) * 1000 + p_orders) // (2 * p_orders)) / 10.0 END AS orders_wow_pct,
       customers, CASE WHEN p_customers > 0 THEN sign(customers - p_customers)
           * ((2 * abs(customers - p_customers) * 1000 + p_customers) // (2 * p_customers)) / 10.0 END AS customers_wow_pct,
       quantity, CASE WHEN p_quantity > 0 THEN sign(quantity - p_quantity)
           * ((2 * abs(quantity - p_quantity) * 1000 + p_quantity) // (2 * p_quantity)) / 10.0 END AS quantity_wow_pct,
       cents / 100.0 AS sales, CASE WHEN p_cents > 0 THEN sign(cents - p_cents)
           * ((2 * abs(cents - p_cents) * 1000 + p_cents) // (2 * p_cents)) / 10.0 END AS sales_wow_pct,
       avg_order_value
FROM prev ORDER BY batch_id

SELECT o.order_id, line_no, o.customer_id, order_ts::DATE AS order_day,
    product_id, product_name, quantity, supplier_id, supplier_name
FROM customer_orders o
JOIN order_items USING (order_id)
JOIN products USING (product_id)
JOIN suppliers USING (supplier_id)
WHERE EXISTS (
    SELECT 1 FROM service_requests r
    WHERE r.request_type = 'day_products'
        AND r.customer_id = o.customer_id
        AND r.requested_ts::DATE = o.order_ts::DATE
)

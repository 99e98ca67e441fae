SELECT product_id, price, if(price <= 0, 'price_not_positive', 'accepted') AS outcome
FROM products

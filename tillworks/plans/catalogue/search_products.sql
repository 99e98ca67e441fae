SELECT product_id, product_name, code_name AS category_name, price
FROM products
LEFT JOIN lookup_codes ON code_id = category_id
WHERE contains(lower(product_name), 'widget')

SELECT review_id, product_id, rating, 'rating_out_of_range' AS reason
FROM review_submissions
WHERE rating < 1 OR rating > 5

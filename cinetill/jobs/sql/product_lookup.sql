-- Title, price and stock of the products that requests name.
SELECT p.prod_id, movietitle, price, description, stock,
       i.prod_id IS NOT NULL AND m.movieid IS NOT NULL AS complete
FROM products p
LEFT JOIN inventory i ON i.prod_id = p.prod_id
LEFT JOIN movies m ON m.movieid = p.movieid
WHERE p.prod_id IN (SELECT prod_id FROM store_requests)

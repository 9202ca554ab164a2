-- Editions of movies with their stock.
SELECT prod_id, movieid, price, description, stock
FROM products JOIN inventory USING (prod_id)
WHERE movieid IS NOT NULL

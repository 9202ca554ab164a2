-- The products under a stock-out alert.
SELECT prod_id, movieid, price, description, stock, units_sold, empty_date
FROM products JOIN inventory USING (prod_id)
WHERE empty_date IS NOT NULL

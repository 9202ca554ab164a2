-- The cities from which VISA holders ordered in April 2016.
SELECT count(DISTINCT city) AS cities
FROM customers
WHERE creditcardtype = 'VISA'
  AND customerid
      IN (SELECT customerid FROM shop_orders WHERE strftime(orderdate, '%Y%m') = '201604')

-- One line per order and product. The mean price is rounded in whole cents to stay exact.
WITH merged AS (
    SELECT orderid, prod_id, (sum(price) * 100)::HUGEINT AS cents, count(price) AS prices,
           sum(quantity)::BIGINT AS quantity, count(*) AS merged_rows
    FROM orderdetail GROUP BY ALL
)
SELECT orderid, prod_id,
       (sign(cents) * ((2 * abs(cents) + prices) // (2 * prices))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS price,
       quantity, merged_rows
FROM merged

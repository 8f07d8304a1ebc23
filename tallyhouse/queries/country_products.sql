-- Which products have been sold into which countries? Rebuilt on every run.
drop table if exists country_products;

-- A missing country or stock code is kept; it shows where the source data has gaps.
CREATE TABLE country_products AS
SELECT DISTINCT country, stock_code
FROM stg_retail
WHERE left(invoice, 1) NOT IN ('C', 'c') AND customer_id IS NOT NULL AND quantity > 0 AND price > 0;

-- The whole range of every market.
Select * From country_products;

-- The markets served.
select distinct country from country_products;

-- The size of the table.
SELECT count(*) AS listings FROM country_products;

-- End of the script.
-- Further statements can use country_products like any other warehouse table.

-- What was sold and what was cancelled of each product. Rebuilt on every run.
DROP TABLE IF EXISTS product_ledger;

CREATE TABLE product_ledger (
    entry STRING,
    stock_code STRING,
    line_count BIGINT,
    total_qty BIGINT,
    revenue DECIMAL(28, 2)
);

INSERT INTO product_ledger
SELECT 'sold', stock_code, count(*), sum(quantity), sum(round(quantity * price, 2))
FROM stg_retail
WHERE left(invoice, 1) NOT IN ('C', 'c') AND customer_id IS NOT NULL AND quantity > 0 AND price > 0
GROUP BY stock_code;

-- Cancellations bring no revenue, so that column stays null.
INSERT INTO product_ledger (total_qty, line_count, stock_code, entry)
SELECT sum(quantity), count(*), stock_code, 'cancelled'
FROM stg_retail
WHERE left(invoice, 1) IN ('C', 'c')
GROUP BY stock_code;

-- The closing entry tells readers that the ledger is complete.
INSERT INTO product_ledger (line_count, entry) VALUES (0, 'end');

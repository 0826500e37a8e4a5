-- Retail sales of energy drinks and juice from June 2008 to July 2009.
SELECT source_system, invoice_id, line_no, sale_date, customer_key, product_key, category, quantity, amount
FROM described_facts
WHERE customer_type = 'R' AND category IN ('Energy Drink', 'Juice') AND sale_date BETWEEN '2008-06-01' AND '2009-07-31'

-- Each live sales line once.
SELECT DISTINCT ticket, line, sold_on, buyer, seller, item, units FROM sales_current

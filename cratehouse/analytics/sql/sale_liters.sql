-- Each sale's quantity, volume and liters.
SELECT source_system, invoice_id, line_no, sale_date, product_key, quantity, volume_cm3, liters FROM described_facts

-- Every sale with its calendar, customer, seller and product attributes.
SELECT source_system, invoice_id, line_no, sale_date, d.year, quarter, month, customer_key, customer_type, state,
       region, age_group, employee_key, gender, product_key, product_name, is_diet, category, volume_cm3, container,
       quantity, liters, amount
FROM described_facts LEFT JOIN dim_date d USING (date_key)

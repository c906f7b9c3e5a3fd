-- Reference result of payment_mix_by_month; appended to warehouse.sql.
SELECT CAST(purchase_date_key // 10000 AS INTEGER) AS year,
       CAST(purchase_date_key // 100 % 100 AS INTEGER) AS month,
       CASE payment_key WHEN 1 THEN 'credit_card' WHEN 2 THEN 'boleto' WHEN 3 THEN 'voucher'
            WHEN 4 THEN 'debit_card' WHEN 5 THEN 'not_defined' ELSE 'N/A' END AS payment_type,
       count(DISTINCT order_id) AS orders, count(*) AS items, CAST(CAST(sum(alloc_c) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS allocated
FROM fact_c GROUP BY 1, 2, 3

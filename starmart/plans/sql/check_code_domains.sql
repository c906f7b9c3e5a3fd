-- Reference result of check_code_domains; appended to warehouse.sql.
SELECT 'order_status' AS code_list, order_status AS value, count(*) AS rows FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type, count(*) FROM stg_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card','boleto','voucher','debit_card','not_defined')
GROUP BY 2

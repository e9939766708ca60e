-- Each payment line's amount under the historical (x40) and the dollar (x0.00004) conversion.
SELECT id, total, unit,
       CAST(CASE WHEN unit = 'VND' THEN total * 40 ELSE total END AS BIGINT) AS compat_amount,
       CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2)) AS usd_amount
FROM order_detail

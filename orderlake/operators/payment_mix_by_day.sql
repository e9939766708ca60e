-- Payment lines and dollar amounts per load date and normalised payment method.
SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS load_date,
       CASE WHEN payment IS NULL OR trim(payment) = '' THEN 'unknown' ELSE lower(trim(payment)) END AS method,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(CASE WHEN unit = 'VND' THEN total * 0.00004 ELSE total END AS DECIMAL(22, 2))) AS DECIMAL(32, 2)) AS usd
FROM order_detail GROUP BY 1, 2

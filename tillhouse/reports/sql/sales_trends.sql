-- Daily sales with trailing, month-to-date and year-earlier figures.
-- depends_on: location_days
SELECT
    d.business_id, d.business_date, d.sales_amount,
    if(d.business_date >= '2024-09-07',
        sum(e.sales_amount) FILTER (d.business_date - e.business_date < 7), NULL)
        AS trailing_7_days,
    if(d.business_date >= '2024-09-28',
        sum(e.sales_amount) FILTER (d.business_date - e.business_date < 28), NULL)
        AS trailing_28_days,
    sum(e.sales_amount) FILTER (e.business_date >= date_trunc('month', d.business_date))
        AS month_to_date,
    sum(e.sales_amount) FILTER (d.business_date - e.business_date = 364) AS year_earlier_amount,
    d.sales_amount / nullif(year_earlier_amount, 0) AS year_ratio
FROM location_days d JOIN location_days e
    ON e.business_id = d.business_id AND e.business_date <= d.business_date
GROUP BY 1, 2, 3

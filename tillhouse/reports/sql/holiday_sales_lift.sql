-- Holiday sales against the ordinary same weekdays within four weeks.
-- depends_on: location_days
SELECT
    h.business_id, h.business_date, h.sales_amount, count(d.business_date) AS baseline_days,
    sum(d.sales_amount) / baseline_days AS baseline_amount,
    h.sales_amount / nullif(baseline_amount, 0) AS lift
FROM location_days h LEFT JOIN location_days d
    ON d.business_id = h.business_id AND NOT d.is_holiday
    AND abs(d.business_date - h.business_date) IN (7, 14, 21, 28)
WHERE h.is_holiday GROUP BY 1, 2, 3

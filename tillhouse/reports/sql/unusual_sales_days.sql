-- Trading days more than five median deviations from the median of their weekday.
-- depends_on: tickets_summarized
WITH trading AS (
    SELECT
        business_id, business_date, dayofweek(business_date) AS weekday, is_holiday,
        sum(total_ticket_amount)::DECIMAL(22, 2) AS sales_amount
    FROM tickets_summarized WHERE ticket_count > 0 GROUP BY ALL
), centered AS (
    SELECT
        *, median(sales_amount::DECIMAL(26, 6)) OVER (PARTITION BY business_id, weekday) AS middle
    FROM trading
), spread AS (
    SELECT *, median(abs(sales_amount - middle)) OVER (PARTITION BY business_id, weekday) AS usual
    FROM centered
)
SELECT
    business_id, business_date, sales_amount, middle::DOUBLE AS median_amount,
    usual::DOUBLE AS median_deviation, is_holiday
FROM spread WHERE usual > 0 AND abs(sales_amount - middle) > 5 * usual

-- The documents that hold something which does not fit the raw tables.
-- depends_on: sent_records
WITH expected AS (
    SELECT entity, kind, unnest(string_split(fields, ' ')) AS field
    FROM (VALUES
        ('order', 'time', 'openedDate paidDate closedDate voidDate promisedDate'),
        ('order', 'time', 'estimatedFulfillmentDate createdDate modifiedDate deletedDate'),
        ('order', 'date', 'businessDate voidBusinessDate'),
        ('order', 'flag', 'voided deleted createdInTestMode excessFood'),
        ('order', 'int', 'numberOfGuests'),
        ('order', 'long', 'duration'),
        ('order', 'object', 'server'),
        ('order', 'array', 'checks'),
        ('check', 'time', 'openedDate paidDate closedDate voidDate'),
        ('check', 'time', 'createdDate modifiedDate deletedDate'),
        ('check', 'date', 'voidBusinessDate'),
        ('check', 'flag', 'voided deleted taxExempt'),
        ('check', 'long', 'duration'),
        ('check', 'money', 'amount taxAmount totalAmount'),
        ('check', 'array', 'selections'),
        ('selection', 'time', 'voidDate createdDate modifiedDate'),
        ('selection', 'date', 'voidBusinessDate'),
        ('selection', 'flag', 'voided deferred'),
        ('selection', 'int', 'seatNumber'),
        ('selection', 'money', 'price preDiscountPrice receiptLinePrice tax'),
        ('selection', 'quantity', 'quantity'),
        ('selection', 'object', 'item itemGroup salesCategory diningOption'),
        ('time_entry', 'time', 'inDate outDate createdDate modifiedDate deletedDate'),
        ('time_entry', 'date', 'businessDate'),
        ('time_entry', 'flag', 'deleted autoClockedOut'),
        ('time_entry', 'money', 'hourlyWage cashSales nonCashSales'),
        ('time_entry', 'money', 'declaredCashTips nonCashTips tipsWithheld'),
        ('time_entry', 'money', 'cashGratuityServiceCharges nonCashGratuityServiceCharges'),
        ('time_entry', 'quantity', 'regularHours overtimeHours'),
        ('time_entry', 'object', 'employeeReference jobReference'),
        ('employee', 'time', 'createdDate modifiedDate deletedDate'),
        ('employee', 'flag', 'deleted'),
        ('employee', 'array', 'jobReferences')
    ) AS listed (entity, kind, fields)
), sent AS (
    SELECT
        feed, response_id, position, kind,
        json_type(node -> field) AS sent_as,
        sent_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        node ->> field AS text
    FROM sent_records JOIN expected USING (entity)
)
SELECT feed, response_id, position FROM sent_records WHERE json_type(node) != 'OBJECT'
UNION
SELECT feed, response_id, position FROM sent
WHERE sent_as != 'NULL' AND NOT CASE
    WHEN kind IN ('object', 'array') THEN sent_as = upper(kind)
    WHEN sent_as IN ('OBJECT', 'ARRAY') THEN true
    WHEN kind = 'flag' THEN sent_as = 'BOOLEAN'
    WHEN kind = 'time' THEN try_strptime(left(text, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
        AND regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
    WHEN kind = 'date' THEN try_strptime(text, ['%Y-%m-%d', '%Y%m%d']) IS NOT NULL
        AND regexp_full_match(text, '\d{8}|\d{4}-\d\d-\d\d')
    WHEN NOT is_number THEN false
    WHEN kind = 'money' THEN try_cast(text AS DECIMAL(12, 2)) IS NOT NULL
    WHEN kind = 'quantity' THEN try_cast(text AS DECIMAL(10, 4)) IS NOT NULL
    WHEN try_cast(text AS DOUBLE) % 1 != 0 THEN false
    WHEN kind = 'int' THEN try_cast(text AS INT) IS NOT NULL
    ELSE try_cast(text AS BIGINT) IS NOT NULL
END

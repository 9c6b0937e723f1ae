-- The time entry rows that the feed brings, with their origin.
-- depends_on: accepted_records
SELECT
    scalars['guid'] AS time_entry_id,
    scalars['entityType'] AS entity_type,
    scalars['externalId'] AS external_id,
    scalars['nonCashSales']::DECIMAL(12, 2) AS non_cash_sales,
    left(scalars['outDate'], 19)::TIMESTAMP AS out_date,
    scalars['overtimeHours']::DECIMAL(10, 4) AS overtime_hours,
    scalars['breaks'] AS breaks,
    scalars['shiftReference'] AS shift_reference,
    scalars['nonCashGratuityServiceCharges']::DECIMAL(12, 2) AS non_cash_gratuity_service_charges,
    left(scalars['inDate'], 19)::TIMESTAMP AS in_date,
    scalars['regularHours']::DECIMAL(10, 4) AS regular_hours,
    scalars['tipsWithheld']::DECIMAL(12, 2) AS tips_withheld,
    strptime(scalars['businessDate'], ['%Y-%m-%d', '%Y%m%d'])::DATE AS business_date,
    scalars['cashGratuityServiceCharges']::DECIMAL(12, 2) AS cash_gratuity_service_charges,
    left(scalars['createdDate'], 19)::TIMESTAMP AS created_date,
    scalars['deleted']::BOOLEAN AS deleted,
    left(scalars['deletedDate'], 19)::TIMESTAMP AS deleted_date,
    scalars['cashSales']::DECIMAL(12, 2) AS cash_sales,
    scalars['hourlyWage']::DECIMAL(12, 2) AS hourly_wage,
    scalars['nonCashTips']::DECIMAL(12, 2) AS non_cash_tips,
    left(scalars['modifiedDate'], 19)::TIMESTAMP AS modified_date,
    scalars['declaredCashTips']::DECIMAL(12, 2) AS declared_cash_tips,
    scalars['autoClockedOut']::BOOLEAN AS auto_clocked_out,
    linked_ids['employeeReference'] AS employee_id,
    linked_ids['jobReference'] AS job_id,
    location_id AS restaurant_external_id,
    locations.name AS restaurant_name,
    locations.address AS restaurant_address,
    batch_id, location_id, extract_date, position
FROM accepted_records
LEFT JOIN locations ON locations.external_id = location_id
WHERE entity = 'time_entry'

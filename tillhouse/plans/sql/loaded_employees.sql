-- The employee rows that the feed brings, with their origin.
-- depends_on: accepted_records
SELECT
    scalars['guid'] AS employee_id,
    scalars['entityType'] AS entity_type,
    scalars['externalId'] AS external_id,
    scalars['v2EmployeeGuid'] AS v2_employee_guid,
    scalars['lastName'] AS last_name,
    scalars['phoneNumberCountryCode'] AS phone_number_country_code,
    scalars['firstName'] AS first_name,
    scalars['chosenName'] AS chosen_name,
    left(scalars['createdDate'], 19)::TIMESTAMP AS created_date,
    scalars['phoneNumber'] AS phone_number,
    scalars['deleted']::BOOLEAN AS deleted,
    left(scalars['deletedDate'], 19)::TIMESTAMP AS deleted_date,
    left(scalars['modifiedDate'], 19)::TIMESTAMP AS modified_date,
    scalars['externalEmployeeId'] AS external_employee_id,
    scalars['email'] AS email,
    location_id AS restaurant_external_id,
    locations.name AS restaurant_name,
    locations.address AS restaurant_address,
    batch_id, location_id, extract_date, position
FROM accepted_records
LEFT JOIN locations ON locations.external_id = location_id
WHERE entity = 'employee'

-- The order rows that the feed brings, with their origin.
-- depends_on: accepted_records
SELECT
    scalars['guid'] AS order_id,
    scalars['entityType'] AS entity_type,
    scalars['externalId'] AS external_id,
    scalars['revenueCenter'] AS revenue_center,
    scalars['displayNumber'] AS display_number,
    scalars['source'] AS source,
    left(scalars['voidDate'], 19)::TIMESTAMP AS void_date,
    left(scalars['paidDate'], 19)::TIMESTAMP AS paid_date,
    scalars['voided']::BOOLEAN AS voided,
    left(scalars['estimatedFulfillmentDate'], 19)::TIMESTAMP AS estimated_fulfillment_date,
    scalars['requiredPrepTime'] AS required_prep_time,
    left(scalars['openedDate'], 19)::TIMESTAMP AS opened_date,
    left(scalars['deletedDate'], 19)::TIMESTAMP AS deleted_date,
    left(scalars['modifiedDate'], 19)::TIMESTAMP AS modified_date,
    left(scalars['promisedDate'], 19)::TIMESTAMP AS promised_date,
    scalars['createdInTestMode']::BOOLEAN AS created_in_test_mode,
    scalars['duration']::BIGINT AS duration,
    strptime(scalars['businessDate'], ['%Y-%m-%d', '%Y%m%d'])::DATE AS business_date,
    scalars['excessFood']::BOOLEAN AS excess_food,
    scalars['table'] AS table_ref,
    scalars['approvalStatus'] AS approval_status,
    scalars['deliveryInfo'] AS delivery_info,
    scalars['serviceArea'] AS service_area,
    scalars['curbsidePickupInfo'] AS curbside_pickup_info,
    scalars['numberOfGuests']::INT AS number_of_guests,
    scalars['diningOption'] AS dining_option,
    scalars['appliedPackagingInfo'] AS applied_packaging_info,
    strptime(scalars['voidBusinessDate'], ['%Y-%m-%d', '%Y%m%d'])::DATE AS void_business_date,
    scalars['deleted']::BOOLEAN AS deleted,
    left(scalars['createdDate'], 19)::TIMESTAMP AS created_date,
    left(scalars['closedDate'], 19)::TIMESTAMP AS closed_date,
    scalars['channelGuid'] AS channel_guid,
    linked_ids['server'] AS server_id,
    location_id AS restaurant_external_id,
    locations.name AS restaurant_name,
    locations.address AS restaurant_address,
    batch_id, location_id, extract_date, position
FROM accepted_records
LEFT JOIN locations ON locations.external_id = location_id
WHERE entity = 'order'

-- The check rows that the feed brings, with their origin.
-- depends_on: accepted_records
SELECT
    scalars['guid'] AS check_id,
    scalars['entityType'] AS entity_type,
    scalars['externalId'] AS external_id,
    scalars['displayNumber'] AS display_number,
    left(scalars['voidDate'], 19)::TIMESTAMP AS void_date,
    scalars['duration']::BIGINT AS duration,
    scalars['openedBy'] AS opened_by,
    left(scalars['paidDate'], 19)::TIMESTAMP AS paid_date,
    scalars['appliedLoyaltyInfo'] AS applied_loyalty_info,
    scalars['voided']::BOOLEAN AS voided,
    scalars['paymentStatus'] AS payment_status,
    scalars['amount']::DECIMAL(12, 2) AS amount,
    scalars['tabName'] AS tab_name,
    scalars['taxExempt']::BOOLEAN AS tax_exempt,
    scalars['taxExemptionAccount'] AS tax_exemption_account,
    left(scalars['openedDate'], 19)::TIMESTAMP AS opened_date,
    scalars['totalAmount']::DECIMAL(12, 2) AS total_amount,
    strptime(scalars['voidBusinessDate'], ['%Y-%m-%d', '%Y%m%d'])::DATE AS void_business_date,
    left(scalars['createdDate'], 19)::TIMESTAMP AS created_date,
    scalars['deleted']::BOOLEAN AS deleted,
    left(scalars['closedDate'], 19)::TIMESTAMP AS closed_date,
    left(scalars['deletedDate'], 19)::TIMESTAMP AS deleted_date,
    left(scalars['modifiedDate'], 19)::TIMESTAMP AS modified_date,
    scalars['taxAmount']::DECIMAL(12, 2) AS tax_amount,
    scalars['customer'] AS customer,
    coalesce(scalars['order_id'], document_id) AS order_id,
    batch_id, location_id, extract_date, position
FROM accepted_records
WHERE entity = 'check'

-- The selection rows that the feed brings, with their origin.
-- depends_on: accepted_records
SELECT
    scalars['guid'] AS selection_id,
    scalars['entityType'] AS entity_type,
    scalars['externalId'] AS external_id,
    scalars['voidReason'] AS void_reason,
    left(scalars['voidDate'], 19)::TIMESTAMP AS void_date,
    scalars['fulfillmentStatus'] AS fulfillment_status,
    scalars['optionGroupPricingMode'] AS option_group_pricing_mode,
    scalars['salesCategory'] AS sales_category,
    scalars['selectionType'] AS selection_type,
    scalars['price']::DECIMAL(12, 2) AS price,
    scalars['voided']::BOOLEAN AS voided,
    scalars['storedValueTransactionId'] AS stored_value_transaction_id,
    scalars['unitOfMeasure'] AS unit_of_measure,
    scalars['refundDetails'] AS refund_details,
    scalars['giftCard'] AS gift_card,
    scalars['tax']::DECIMAL(12, 2) AS tax,
    left(scalars['modifiedDate'], 19)::TIMESTAMP AS modified_date,
    scalars['deferred']::BOOLEAN AS deferred,
    scalars['preDiscountPrice']::DECIMAL(12, 2) AS pre_discount_price,
    scalars['optionGroup'] AS option_group,
    scalars['displayName'] AS display_name,
    scalars['seatNumber']::INT AS seat_number,
    scalars['giftCardSelectionInfo'] AS gift_card_selection_info,
    scalars['splitOrigin'] AS split_origin,
    scalars['taxInclusion'] AS tax_inclusion,
    scalars['quantity']::DECIMAL(10, 4) AS quantity,
    scalars['receiptLinePrice']::DECIMAL(12, 2) AS receipt_line_price,
    scalars['diningOption'] AS dining_option,
    strptime(scalars['voidBusinessDate'], ['%Y-%m-%d', '%Y%m%d'])::DATE AS void_business_date,
    left(scalars['createdDate'], 19)::TIMESTAMP AS created_date,
    scalars['preModifier'] AS pre_modifier,
    scalars['fulfillment'] AS fulfillment,
    linked_ids['salesCategory'] AS sales_category_id,
    linked_ids['itemGroup'] AS item_group_id,
    linked_ids['item'] AS item_id,
    linked_ids['diningOption'] AS dining_option_id,
    coalesce(scalars['order_id'], document_id) AS order_id,
    coalesce(scalars['check_id'], parent_id) AS check_id,
    batch_id, location_id, extract_date, position
FROM accepted_records
WHERE entity = 'selection'

"""Explicit schemas for all input tables. The library never uses schema inference.

Timestamps use TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
QUANTITY = DecimalType(10, 4)

# Result types for sums of money, quantities or hours, and unrounded wages.
MONEY_SUM = DecimalType(22, 2)
QUANTITY_SUM = DecimalType(20, 4)
WAGE_SUM = DecimalType(33, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = _build_schema(
    order_id=TEXT,
    entity_type=TEXT,
    external_id=TEXT,
    revenue_center=TEXT,
    display_number=TEXT,
    source=TEXT,
    void_date=TIMESTAMP,
    paid_date=TIMESTAMP,
    voided=FLAG,
    estimated_fulfillment_date=TIMESTAMP,
    required_prep_time=TEXT,
    opened_date=TIMESTAMP,
    deleted_date=TIMESTAMP,
    modified_date=TIMESTAMP,
    promised_date=TIMESTAMP,
    created_in_test_mode=FLAG,
    duration=LONG,
    business_date=DATE,
    excess_food=FLAG,
    table_ref=TEXT,
    approval_status=TEXT,
    delivery_info=TEXT,
    service_area=TEXT,
    curbside_pickup_info=TEXT,
    number_of_guests=INT,
    dining_option=TEXT,
    applied_packaging_info=TEXT,
    void_business_date=DATE,
    deleted=FLAG,
    created_date=TIMESTAMP,
    closed_date=TIMESTAMP,
    channel_guid=TEXT,
    server_id=TEXT,
    restaurant_external_id=TEXT,
    restaurant_name=TEXT,
    restaurant_address=TEXT,
)

CHECKS = _build_schema(
    check_id=TEXT,
    entity_type=TEXT,
    external_id=TEXT,
    display_number=TEXT,
    void_date=TIMESTAMP,
    duration=LONG,
    opened_by=TEXT,
    paid_date=TIMESTAMP,
    applied_loyalty_info=TEXT,
    voided=FLAG,
    payment_status=TEXT,
    amount=MONEY,
    tab_name=TEXT,
    tax_exempt=FLAG,
    tax_exemption_account=TEXT,
    opened_date=TIMESTAMP,
    total_amount=MONEY,
    void_business_date=DATE,
    created_date=TIMESTAMP,
    deleted=FLAG,
    closed_date=TIMESTAMP,
    deleted_date=TIMESTAMP,
    modified_date=TIMESTAMP,
    tax_amount=MONEY,
    customer=TEXT,
    order_id=TEXT,
)

SELECTIONS = _build_schema(
    selection_id=TEXT,
    entity_type=TEXT,
    external_id=TEXT,
    void_reason=TEXT,
    void_date=TIMESTAMP,
    fulfillment_status=TEXT,
    option_group_pricing_mode=TEXT,
    sales_category=TEXT,
    selection_type=TEXT,
    price=MONEY,
    voided=FLAG,
    stored_value_transaction_id=TEXT,
    unit_of_measure=TEXT,
    refund_details=TEXT,
    gift_card=TEXT,
    tax=MONEY,
    modified_date=TIMESTAMP,
    deferred=FLAG,
    pre_discount_price=MONEY,
    option_group=TEXT,
    display_name=TEXT,
    seat_number=INT,
    gift_card_selection_info=TEXT,
    split_origin=TEXT,
    tax_inclusion=TEXT,
    quantity=QUANTITY,
    receipt_line_price=MONEY,
    dining_option=TEXT,
    void_business_date=DATE,
    created_date=TIMESTAMP,
    pre_modifier=TEXT,
    fulfillment=TEXT,
    sales_category_id=TEXT,
    item_group_id=TEXT,
    item_id=TEXT,
    dining_option_id=TEXT,
    order_id=TEXT,
    check_id=TEXT,
)

TIME_ENTRIES = _build_schema(
    time_entry_id=TEXT,
    entity_type=TEXT,
    external_id=TEXT,
    non_cash_sales=MONEY,
    out_date=TIMESTAMP,
    overtime_hours=QUANTITY,
    breaks=TEXT,
    shift_reference=TEXT,
    non_cash_gratuity_service_charges=MONEY,
    in_date=TIMESTAMP,
    regular_hours=QUANTITY,
    tips_withheld=MONEY,
    business_date=DATE,
    cash_gratuity_service_charges=MONEY,
    created_date=TIMESTAMP,
    deleted=FLAG,
    deleted_date=TIMESTAMP,
    cash_sales=MONEY,
    hourly_wage=MONEY,
    non_cash_tips=MONEY,
    modified_date=TIMESTAMP,
    declared_cash_tips=MONEY,
    auto_clocked_out=FLAG,
    employee_id=TEXT,
    job_id=TEXT,
    restaurant_external_id=TEXT,
    restaurant_name=TEXT,
    restaurant_address=TEXT,
)

EMPLOYEES = _build_schema(
    employee_id=TEXT,
    entity_type=TEXT,
    external_id=TEXT,
    v2_employee_guid=TEXT,
    last_name=TEXT,
    phone_number_country_code=TEXT,
    first_name=TEXT,
    chosen_name=TEXT,
    created_date=TIMESTAMP,
    phone_number=TEXT,
    deleted=FLAG,
    deleted_date=TIMESTAMP,
    modified_date=TIMESTAMP,
    external_employee_id=TEXT,
    email=TEXT,
    restaurant_external_id=TEXT,
    restaurant_name=TEXT,
    restaurant_address=TEXT,
)

EMPLOYEE_JOBS = _build_schema(employee_id=TEXT, job_id=TEXT, external_id=TEXT)

LOCATIONS = _build_schema(external_id=TEXT, name_simple=TEXT, name=TEXT, address=TEXT)

HOLIDAYS = _build_schema(holiday_date=DATE, holiday_name=TEXT)

PAGED_RESPONSES = _build_schema(
    response_id=LONG,
    batch_id=LONG,
    location_id=TEXT,
    extract_date=DATE,
    attempt=INT,
    page=INT,
    status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

UNPAGED_RESPONSES = StructType(
    [field for field in PAGED_RESPONSES if field.name != "page"]
)

TABLES = {
    "locations": LOCATIONS,
    "us_holidays": HOLIDAYS,
    "pos_orders": ORDERS,
    "order_checks": CHECKS,
    "order_check_selections": SELECTIONS,
    "time_entries": TIME_ENTRIES,
    "order_pages": PAGED_RESPONSES,
    "time_entry_responses": UNPAGED_RESPONSES,
    "employee_responses": UNPAGED_RESPONSES,
}

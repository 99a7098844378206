"""Schema definitions for the input feeds and stored tables. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def string_schema(*names: str) -> StructType:
    return schema(**dict.fromkeys(names, STRING))


ORDER_FEED_TIMESTAMP_COLUMNS = (
    "o_created_at",
    "o_completed_at",
    "o_cancelled_at",
    "f_packed_at",
    "f_picked_up_at",
    "f_delivered_at",
    "f_rto_requested_at",
    "promised_on_confirm",
    "promised_on_select",
    "row_updated_at",
)

_ORDER_FEED_DETAILS = schema(
    record_id=LONG,
    network_order_id=STRING,
    network_transaction_id=STRING,
    buyer_np=STRING,
    seller_np=STRING,
    provider_id=STRING,
    seller_name=STRING,
    seller_pincode=STRING,
    delivery_pincode=STRING,
    domain_code=STRING,
    item_category=STRING,
    item_consolidated_category=STRING,
    order_status=STRING,
    fulfillment_status=STRING,
    cancellation_code=STRING,
    f_cancellation_code=STRING,
)

ORDER_FEED = schema(
    _ORDER_FEED_DETAILS,
    string_schema(
        "on_confirm_sync_response",
        "on_confirm_error_code",
        *ORDER_FEED_TIMESTAMP_COLUMNS,
    ),
)

LANDED_ORDER_ITEMS = schema(
    _ORDER_FEED_DETAILS,
    **dict.fromkeys(ORDER_FEED_TIMESTAMP_COLUMNS, TIMESTAMP_NTZ),
    load_day=DATE,
    order_date=DATE,
)

CLEAN_ORDER_ITEMS = schema(
    record_id=LONG,
    load_day=DATE,
    network_order_id=STRING,
    network_transaction_id=STRING,
    buyer_np=STRING,
    seller_np=STRING,
    provider_id=STRING,
    seller_name=STRING,
    seller_pincode=STRING,
    delivery_pincode=STRING,
    domain_code=STRING,
    category=STRING,
    item_status=STRING,
    cancellation_code=STRING,
    order_date=DATE,
    created_at=TIMESTAMP_NTZ,
    ready_to_ship_at=TIMESTAMP_NTZ,
    shipped_at=TIMESTAMP_NTZ,
    promised_at=TIMESTAMP_NTZ,
    completed_at=TIMESTAMP_NTZ,
    cancelled_at=TIMESTAMP_NTZ,
    row_updated_at=TIMESTAMP_NTZ,
)

ROLLED_UP_ORDERS = schema(
    load_day=DATE,
    network_order_id=STRING,
    network_transaction_id=STRING,
    buyer_np=STRING,
    seller_np=STRING,
    provider_key=STRING,
    domain_code=STRING,
    consolidated_category=STRING,
    order_status=STRING,
    category=STRING,
    provider_id=STRING,
    seller_name=STRING,
    seller_pincode=STRING,
    delivery_pincode=STRING,
    cancellation_code=STRING,
    order_date=DATE,
    created_at=TIMESTAMP_NTZ,
    ready_to_ship_at=TIMESTAMP_NTZ,
    shipped_at=TIMESTAMP_NTZ,
    promised_at=TIMESTAMP_NTZ,
    completed_at=TIMESTAMP_NTZ,
    cancelled_at=TIMESTAMP_NTZ,
    row_updated_at=TIMESTAMP_NTZ,
    last_record_id=LONG,
)

_ORDER_DETAILS = schema(
    buyer_np=STRING,
    seller_np=STRING,
    network_order_id=STRING,
    provider_id=STRING,
    seller_name=STRING,
    seller_pincode=STRING,
    delivery_pincode=STRING,
    cancellation_code=STRING,
    created_at=TIMESTAMP_NTZ,
    order_date=DATE,
    domain_code=STRING,
    on_time_del=DOUBLE,
    shipped_at=TIMESTAMP_NTZ,
    ready_to_ship_at=TIMESTAMP_NTZ,
    promised_at=TIMESTAMP_NTZ,
    tat_dif=DOUBLE,
    tat_diff_days=DOUBLE,
    day_diff=DOUBLE,
    min_diff=DOUBLE,
    tat_time=DOUBLE,
    no_key=INT,
    order_status=STRING,
    updated_at=TIMESTAMP_NTZ,
    category=STRING,
    consolidated_category=STRING,
)

ORDERS = schema(_ORDER_DETAILS, network_transaction_id=STRING, modified_date=DATE)
ORDER_HANDOVER = schema(
    _ORDER_DETAILS, row_updated_at=TIMESTAMP_NTZ, network_transaction_id=STRING
)
STAGED_ORDERS = schema(ORDER_HANDOVER, load_day=DATE, last_record_id=LONG)

LOGISTICS_FEED_TIMESTAMP_COLUMNS = (
    "order_created_at",
    "o_completed_on_date",
    "o_cancelled_at_date",
    "promised_time_to_deliver",
    "f_order_delivered_at_date",
    "f_order_picked_up_date",
    "f_out_for_delivery_since_date",
    "f_ready_to_ship_at_date",
    "f_cancelled_at_date",
    "f_agent_assigned_at_date",
    "pickup_tat",
    "rts_tat",
    "f_order_picked_up_date_from_fulfillment",
    "f_at_pickup_from_date",
    "f_at_delivery_from_date",
)

LOGISTICS_FEED = schema(
    record_id=LONG,
    bap_id=STRING,
    bpp_id=STRING,
    order_id=STRING,
    transaction_id=STRING,
    fulfillment_status=STRING,
    fulfillment_type=STRING,
    cancellation_code=STRING,
    latest_order_status=STRING,
    network_retail_order_id=STRING,
    network_retail_order_category=STRING,
    pick_up_pincode=STRING,
    delivery_pincode=STRING,
    shipment_type=STRING,
    motorable_distance=STRING,
    cod_order=STRING,
    provider_name=STRING,
    on_confirm_sync_response=STRING,
    on_confirm_error_code=STRING,
    pickup_tat_duration=STRING,
    rts_tat_duration=STRING,
    **dict.fromkeys(LOGISTICS_FEED_TIMESTAMP_COLUMNS, STRING),
    row_updated_at=STRING,
)

SHIPMENTS = schema(
    bap_id=STRING,
    bpp_id=STRING,
    order_id=STRING,
    transaction_id=STRING,
    fulfillment_status=STRING,
    cod_order=STRING,
    order_date=DATE,
    order_created_at=TIMESTAMP_NTZ,
    cancellation_code=STRING,
    latest_order_status=STRING,
    retail_order_id=STRING,
    pick_up_pincode=STRING,
    delivery_pincode=STRING,
    retail_category=STRING,
    shipment_type=STRING,
    motorable_distance=STRING,
    provider_name=STRING,
    pickup_tat=TIMESTAMP_NTZ,
    rts_tat=TIMESTAMP_NTZ,
    f_ready_to_ship_at_date=TIMESTAMP_NTZ,
    f_at_pickup_from_date=TIMESTAMP_NTZ,
    f_agent_assigned_at_date=TIMESTAMP_NTZ,
    delivered_date=TIMESTAMP_NTZ,
    cancelled_date=TIMESTAMP_NTZ,
    picked_date=TIMESTAMP_NTZ,
    drop_row=INT,
    row_updated=DATE,
    promised_time_to_deliver=TIMESTAMP_NTZ,
    fulfillment_type=STRING,
)

SHEET_ROWS = schema(sheet=STRING, fetched_on=DATE, row_no=LONG, cells=STRING_ARRAY)
MEASURE_LINES = schema(
    workbook_id=LONG,
    row_no=LONG,
    table_name=STRING,
    measure_name=STRING,
    formula=STRING,
)

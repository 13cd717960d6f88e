"""Explicit schemas for the raw inputs and stored tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
# Card counts can be fractional because the courier's count is derived from a monetary amount.
CARDS = DecimalType(18, 2)

# Requests and deliveries use opposite type codes for urgent and automatic.
URGENT_REQUEST = 0
AUTOMATIC_REQUEST = 1
AUTOMATIC_DELIVERY = 0
URGENT_DELIVERY = 1


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


REQUESTS = columns(
    id=TEXT,
    dttm=LOCAL_TIME,
    dep_id=TEXT,
    vsp=TEXT,
    order_count=LONG,
    balance=LONG,
    order_type=INT,
    status=TEXT,
    address=TEXT,
    client_short=TEXT,
    phone=TEXT,
)
DELIVERIES = columns(
    id=TEXT,
    dt=DATE,
    dep_id=TEXT,
    vsp=TEXT,
    delivery_cnt=CARDS,
    delivery_type=INT,
    status=TEXT,
)
SALES = columns(
    dt=DATE, tab_num=TEXT, vsp=TEXT, expense_type=INT, pos_gr=TEXT, expense_cnt=LONG
)
BALANCES = columns(vsp=TEXT, balance=CARDS, dt=DATE)

TICKET_EXPORT = columns(
    row_no=LONG,
    id=TEXT,
    short_desc=TEXT,
    full_desc=TEXT,
    dttm=TEXT,
    status=TEXT,
    client=TEXT,
    tb=TEXT,
    dep_id=TEXT,
)
AUTO_SHEET = columns(
    row_no=LONG,
    dt=TEXT,
    vsp=TEXT,
    delivery_cnt=CARDS,
    id=TEXT,
    dep_id=TEXT,
    status=TEXT,
)
URGENT_SHEET = columns(
    row_no=LONG, id=TEXT, dt=TEXT, amount=TEXT, delivery_state=TEXT, order_status=TEXT
)
OPERATIONS = columns(
    date_report=DATE,
    date_month=DATE,
    employee_id=DOUBLE,
    employee_fio=TEXT,
    employee_position_gr=TEXT,
    urf_code_uni=TEXT,
    product_id=INT,
    operation_id=INT,
    quantity=LONG,
)
BRANCH_LIST = columns(
    urf_code=TEXT,
    gosb=LONG,
    vsp=LONG,
    fact_address=TEXT,
    ul_address=TEXT,
    tb_name=TEXT,
    subj_rf=TEXT,
    city=TEXT,
    vsp_format=TEXT,
    actions=TEXT,
    kun=TEXT,
)
BRANCH_MASTER = columns(
    vsp_code=TEXT,
    ul_address=TEXT,
    city=TEXT,
    street=TEXT,
    house=TEXT,
    address_add=TEXT,
    near_vsp=TEXT,
    near_vsp_dist=DOUBLE,
    subj_rf=TEXT,
)
OPENING_HOURS = columns(
    tb=TEXT,
    gosb=LONG,
    vsp=LONG,
    vip=INT,
    category_serv=TEXT,
    subj_rf=TEXT,
    city=TEXT,
    address=TEXT,
    dt=DATE,
    worktime=TEXT,
    dinner_time=TEXT,
    fa_metro=TEXT,
    vsp_name=TEXT,
)
BRANCH_HOURS = columns(vsp_name=TEXT, dt=DATE, worktime=TEXT, dinner_time=TEXT)
DIVISIONS = columns(gosb=LONG, gosb_name=TEXT, tb=TEXT, tb_code=TEXT)
DELIVERY_STATUSES = columns(status_id=LONG, status=TEXT, outcome=TEXT)

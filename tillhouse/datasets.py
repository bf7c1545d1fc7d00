"""The shop's four source datasets and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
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
    TimestampType,
)

_TEXT = StringType()


def _schema(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema from `base`, with `columns` adding fields or overriding their types."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Dataset:
    """The file format, schema and keys of a source dataset.

    `required` lists the ID columns a valid row must have, with the business key first.
    `date_column` is derived from `time_column` and is the cleaned table's partition column.
    """

    name: str
    file_format: str
    schema: StructType
    required: tuple[str, ...]
    time_column: str | None = None
    date_column: str | None = None

    @property
    def key(self) -> str:
        return self.required[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == _TEXT]

    @property
    def is_daily(self) -> bool:
        """Whether the dataset is loaded daily; the product catalog is a single undated file."""
        return self.time_column is not None

    @property
    def raw_schema(self) -> StructType:
        """The file schema, with `load_date` prepended for daily datasets."""
        load_date_fields = (
            [StructField("load_date", DateType())] if self.is_daily else []
        )
        return StructType([*load_date_fields, *self.schema])

    @property
    def lines_schema(self) -> StructType:
        """The schema for storing the dataset's files as one row per line of text."""
        if self.is_daily:
            return _schema(
                file_id=LongType(), line_no=LongType(), line=_TEXT, load_date=DateType()
            )
        return _schema(line_no=LongType(), line=_TEXT)


ORDERS = Dataset(
    name="orders",
    file_format="csv",
    schema=_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        product_id=_TEXT,
        quantity=IntegerType(),
        unit_price=DoubleType(),
        total_amount=DoubleType(),
        status=_TEXT,
        order_timestamp=_TEXT,
    ),
    required=("order_id", "customer_id", "product_id"),
    time_column="order_timestamp",
    date_column="order_date",
)

CLICKSTREAM = Dataset(
    name="clickstream",
    file_format="json",
    schema=_schema(
        event_id=_TEXT,
        session_id=_TEXT,
        customer_id=_TEXT,
        url=_TEXT,
        device=_TEXT,
        referral_source=_TEXT,
        event_timestamp=_TEXT,
    ),
    required=("event_id", "session_id"),
    time_column="event_timestamp",
    date_column="event_date",
)

CUSTOMERS = Dataset(
    name="customers",
    file_format="csv",
    schema=_schema(
        customer_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        tier=_TEXT,
        city=_TEXT,
        updated_at=_TEXT,
    ),
    required=("customer_id",),
    time_column="updated_at",
)

PRODUCTS = Dataset(
    name="products",
    file_format="csv",
    schema=_schema(
        product_id=_TEXT, name=_TEXT, category=_TEXT, base_price=DoubleType()
    ),
    required=("product_id",),
)

DAILY_DATASETS = (ORDERS, CLICKSTREAM, CUSTOMERS)
ALL_DATASETS = (*DAILY_DATASETS, PRODUCTS)

SILVER_SCHEMAS = {
    ORDERS: _schema(
        ORDERS.raw_schema,
        order_timestamp=TimestampNTZType(),
        order_date=DateType(),
        product_name=_TEXT,
        product_category=_TEXT,
        base_price=DoubleType(),
        is_high_value_order=BooleanType(),
        ingested_at=TimestampType(),
    ),
    CLICKSTREAM: _schema(
        CLICKSTREAM.raw_schema,
        event_timestamp=TimestampNTZType(),
        event_date=DateType(),
        page_type=_TEXT,
        ingested_at=TimestampType(),
    ),
    CUSTOMERS: _schema(CUSTOMERS.raw_schema, updated_at=TimestampNTZType()),
}

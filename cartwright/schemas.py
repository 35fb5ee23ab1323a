"""Table definitions of the shop: API record shapes and the typed warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINE = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("quantity", T.LongType()),
])
LINES = T.ArrayType(LINE)

# Record shapes as the shop API sends them (and as the landed tables hold them).
PRODUCT_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StructType([
        T.StructField("rate", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ])),
])

USER_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("__v", T.LongType()),
    T.StructField("address", T.StructType([
        T.StructField("geolocation", T.StructType([
            T.StructField("lat", T.StringType()),
            T.StructField("long", T.StringType()),
        ])),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("zipcode", T.StringType()),
    ])),
    T.StructField("name", T.StructType([
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ])),
])

CART_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("products", LINES),
    T.StructField("__v", T.LongType()),
])

RECORD_SCHEMAS = {"products": PRODUCT_RECORD, "users": USER_RECORD, "carts": CART_RECORD}

# Flat raw carts as landed, with the landing time.
LANDED_CARTS = T.StructType(CART_RECORD.fields + [T.StructField("fetched_at", T.TimestampNTZType())])


@dataclass(frozen=True)
class Column:
    """One column of a typed table and the rule its text must pass to load."""

    name: str
    kind: str                      # 'int', 'decimal', 'text', 'timestamp', 'lines'
    precision: int = 0             # decimal digits in total
    scale: int = 0                 # decimal places
    max_length: int | None = None  # characters, for text
    required: bool = False


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...] = ()            # unique keys, audited after the load
    cluster_by: tuple[str, ...] = ()      # sort order of the written table
    comment: str = ""
    audit_columns: tuple[str, ...] = field(default=("created_at", "updated_at"))

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


# The typed tables, in load (positional) order.
PRODUCTS = TableDef(
    "products",
    (
        Column("id", "int", required=True),
        Column("title", "text", max_length=500, required=True),
        Column("price", "decimal", 10, 2, required=True),
        Column("description", "text"),
        Column("category", "text", max_length=100),
        Column("image", "text", max_length=500),
        Column("rating_rate", "decimal", 3, 2),
        Column("rating_count", "int"),
    ),
    keys=("id",),
    cluster_by=("category", "price"),
    comment="Catalog items as loaded from the shop API, one row per item record",
)

USERS = TableDef(
    "users",
    (
        Column("id", "int", required=True),
        Column("email", "text", max_length=100, required=True),
        Column("username", "text", max_length=50, required=True),
        Column("password", "text", max_length=50),
        Column("phone", "text", max_length=20),
        Column("__v", "int"),
        Column("address_geolocation_lat", "decimal", 10, 7),
        Column("address_geolocation_long", "decimal", 10, 7),
        Column("address_city", "text", max_length=100),
        Column("address_street", "text", max_length=200),
        Column("address_number", "int"),
        Column("address_zipcode", "text", max_length=20),
        Column("name_firstname", "text", max_length=50),
        Column("name_lastname", "text", max_length=50),
    ),
    keys=("id", "email", "username"),
    cluster_by=("id",),
    comment="Customers as loaded from the shop API, one row per customer record",
)

CARTS = TableDef(
    "carts",
    (
        Column("id", "int", required=True),
        Column("userid", "int", required=True),
        Column("date", "timestamp", required=True),
        Column("products", "lines", required=True),
        Column("__v", "int"),
    ),
    keys=("id",),
    cluster_by=("userid", "date"),
    comment="Carts (orders) as loaded from the shop API, with their lines",
)

TABLES = {"products": PRODUCTS, "users": USERS, "carts": CARTS}

# Columns the typed load never returns to callers.
HIDDEN_COLUMNS = {"users": ("password",)}


def spark_type(column: Column) -> T.DataType:
    if column.kind == "int":
        return T.LongType()
    if column.kind == "decimal":
        return T.DecimalType(column.precision, column.scale)
    if column.kind == "timestamp":
        return T.TimestampNTZType()
    if column.kind == "lines":
        return LINES
    return T.StringType()


def table_schema(table: TableDef, audit: bool = True) -> T.StructType:
    fields = [T.StructField(c.name, spark_type(c)) for c in table.columns]
    if audit:
        fields += [T.StructField(a, T.TimestampNTZType()) for a in table.audit_columns]
    return T.StructType(fields)

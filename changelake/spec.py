"""Table specs: the declared shape of each captured source table.

A spec names the row columns and their kinds, the primary key, the source
schema's defaults and constraints.  Messages carry no schema, so every
decoder reads with the spec's declared schema and never infers one.

Column kinds and how they appear on the wire of the change connector:

* ``long``  - 64-bit integer, a JSON number
* ``int``   - 32-bit integer, a JSON number
* ``text``  - JSON string, kept verbatim
* ``decimal`` - DECIMAL(p, s); base64 of the big-endian two's-complement
  unscaled value in envelope messages, decimal text in flat messages
* ``timestamp`` - epoch microseconds in envelope messages, ISO-8601 text in
  flat messages
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

CLOCK = "__clock__"  # default that means "the run's clock"


@dataclass(frozen=True)
class Col:
    name: str
    kind: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    table: str
    columns: tuple[Col, ...]
    keys: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    decimal_precision: int = 10
    decimal_scale: int = 2
    # How envelope row images encode values: epoch unit of timestamps
    # ("us", "ms" or "s") and decimals ("base64", "text" or "number").
    timestamp_unit: str = "us"
    decimal_encoding: str = "base64"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> str:
        return self.keys[0]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    # -- schemas -----------------------------------------------------------
    def wire_image_schema(self) -> T.StructType:
        """Row image as sent inside an envelope."""
        def wire(c: Col):
            if c.kind == "decimal" and self.decimal_encoding == "number":
                return T.DecimalType(self.decimal_precision, self.decimal_scale)
            return _WIRE[c.kind]
        return T.StructType([T.StructField(c.name, wire(c)) for c in self.columns])

    def envelope_schema(self) -> T.StructType:
        image = self.wire_image_schema()
        return T.StructType([
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ])

    def flat_schema(self) -> T.StructType:
        """Flat (unwrapped) message: integers as numbers, the rest as text."""
        return T.StructType([T.StructField(c.name, _FLAT[c.kind]) for c in self.columns])

    def typed_schema(self, decimal_as_double: bool = True) -> T.StructType:
        out = []
        for c in self.columns:
            if c.kind == "decimal":
                t = T.DoubleType() if decimal_as_double else T.DecimalType(self.decimal_precision, self.decimal_scale)
            else:
                t = _TYPED[c.kind]
            out.append(T.StructField(c.name, t))
        return T.StructType(out)


_WIRE = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "text": T.StringType(),
    "decimal": T.StringType(),
    "timestamp": T.LongType(),
}
_FLAT = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "text": T.StringType(),
    "decimal": T.StringType(),
    "timestamp": T.StringType(),
}
_TYPED = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "text": T.StringType(),
    "timestamp": T.TimestampType(),
}

# The four captured shop tables, with the source schema's constraints
# (VARCHAR lengths, NOT NULL, UNIQUE) and column defaults.
CUSTOMERS = TableSpec(
    table="customers",
    columns=(
        Col("customer_id", "long", not_null=True),
        Col("email", "text", max_length=255, not_null=True),
        Col("first_name", "text", max_length=100),
        Col("last_name", "text", max_length=100),
        Col("phone", "text", max_length=20),
        Col("created_at", "timestamp"),
        Col("updated_at", "timestamp"),
    ),
    keys=("customer_id",),
    defaults={"created_at": CLOCK, "updated_at": CLOCK},
    unique=("email",),
)

PRODUCTS = TableSpec(
    table="products",
    columns=(
        Col("product_id", "long", not_null=True),
        Col("product_name", "text", max_length=255, not_null=True),
        Col("category", "text", max_length=100),
        Col("price", "decimal"),
        Col("stock_quantity", "int"),
        Col("created_at", "timestamp"),
        Col("updated_at", "timestamp"),
    ),
    keys=("product_id",),
    defaults={"stock_quantity": 0, "created_at": CLOCK, "updated_at": CLOCK},
)

ORDERS = TableSpec(
    table="orders",
    columns=(
        Col("order_id", "long", not_null=True),
        Col("customer_id", "long"),
        Col("order_date", "timestamp"),
        Col("status", "text", max_length=50),
        Col("total_amount", "decimal"),
        Col("shipping_address", "text"),
        Col("created_at", "timestamp"),
        Col("updated_at", "timestamp"),
    ),
    keys=("order_id",),
    defaults={"status": "pending", "order_date": CLOCK, "created_at": CLOCK, "updated_at": CLOCK},
)

ORDER_ITEMS = TableSpec(
    table="order_items",
    columns=(
        Col("order_item_id", "long", not_null=True),
        Col("order_id", "long"),
        Col("product_id", "long"),
        Col("quantity", "int", not_null=True),
        Col("unit_price", "decimal"),
        Col("subtotal", "decimal"),
        Col("created_at", "timestamp"),
    ),
    keys=("order_item_id",),
    defaults={"created_at": CLOCK},
)

SHOP_TABLES = {s.table: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Topic naming of the capture connector: <prefix>.<schema>.<table>.
TOPIC_PREFIX = "shopsrc"
SCHEMA_NAME = "shop"
FLAT_TOPIC_PREFIX = "shopflat"
DEAD_LETTER_TOPIC = "shopsrc.errors"


def topic_for(spec: TableSpec, prefix: str = TOPIC_PREFIX, schema: str = SCHEMA_NAME) -> str:
    return f"{prefix}.{schema}.{spec.table}"

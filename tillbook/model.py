"""Declared schemas, keys and domain policy of the point-of-sale tables.

Every table is described once here: its column names and Spark types, its
serial key, its unique columns, NOT NULL columns and foreign keys.  The
integrity jobs, the loader and the writers all read these declarations, so a
rule is stated in exactly one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
MONEY = T.DecimalType(12, 2)
PRICE = T.DecimalType(12, 4)
RATE = T.DecimalType(5, 4)
AMOUNT = T.DecimalType(28, 6)
TS = T.TimestampNTZType()
# Result type of every summed or derived money column: exact, scale 6.
SUM_AMOUNT = T.DecimalType(38, 6)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "positions": _schema(
        ("title_id", ID), ("title_name", TEXT), ("title_salary", MONEY), ("work_hours", INT)
    ),
    "employees": _schema(
        ("employee_id", ID),
        ("firstname", TEXT),
        ("secondname", TEXT),
        ("middlename", TEXT),
        ("job_title", ID),
    ),
    "time_sheet": _schema(("employee_id", ID), ("time_start", TS), ("time_finish", TS)),
    "menu_level1": _schema(("menu_l1_id", ID), ("menu_l1_name", TEXT)),
    "meals": _schema(("meal_id", ID), ("meal_name", TEXT), ("meal_cost", MONEY)),
    # Price list entries: each holds from ``valid_from`` until the dish's next one.
    "meal_prices": _schema(("price_id", ID), ("meal_id", ID), ("price", PRICE), ("valid_from", TS)),
    "menu_level2": _schema(
        ("menu_l2_id", ID), ("menu_l1", ID), ("meal", ID), ("menu_l2_name", TEXT)
    ),
    "discounts": _schema(("discount_id", ID), ("discount_sum", RATE), ("discount_name", TEXT)),
    "pos_orders": _schema(
        ("order_id", ID), ("waiter", ID), ("order_date", TS), ("discount", ID), ("status", TEXT)
    ),
    "orders_details": _schema(("order_id", ID), ("meal_id", ID), ("qty", INT)),
    "bills": _schema(
        ("bill_id", ID), ("order_id", ID), ("paid_amount", AMOUNT), ("date_paid", TS)
    ),
    "frauds": _schema(
        ("fraud_id", ID), ("fraud_user", TEXT), ("date_action", TS), ("action_text", TEXT)
    ),
    "order_commands": _schema(
        ("seq", ID),
        ("ts", TS),
        ("actor", TEXT),
        ("kind", TEXT),
        ("order_id", ID),
        ("set_cols", T.ArrayType(TEXT, True)),
        ("waiter", ID),
        ("order_date", TS),
        ("discount", ID),
        ("status", TEXT),
    ),
}

# The eleven application tables, in dependency order (parents first).
APP_TABLES = [
    "positions",
    "employees",
    "time_sheet",
    "menu_level1",
    "meals",
    "menu_level2",
    "discounts",
    "pos_orders",
    "orders_details",
    "bills",
    "frauds",
]
# Every table the loader knows, the change feed included.
ALL_TABLES = APP_TABLES + ["order_commands"]

# Serial primary keys: table -> key column.
PRIMARY_KEYS: dict[str, str] = {
    "positions": "title_id",
    "employees": "employee_id",
    "menu_level1": "menu_l1_id",
    "meals": "meal_id",
    "menu_level2": "menu_l2_id",
    "discounts": "discount_id",
    "pos_orders": "order_id",
    "bills": "bill_id",
    "frauds": "fraud_id",
}

# Declared UNIQUE columns other than the primary keys: (table, column).
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("menu_level1", "menu_l1_name"),
    ("meals", "meal_name"),
    ("discounts", "discount_name"),
    ("bills", "order_id"),
]

# Declared NOT NULL columns other than the primary keys: (table, column).
NOT_NULL_COLUMNS: list[tuple[str, str]] = [
    ("meals", "meal_cost"),
    ("pos_orders", "waiter"),
    ("orders_details", "meal_id"),
]


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    cascades: bool = False

    @property
    def parent_key(self) -> str:
        return PRIMARY_KEYS[self.parent]


# The nine declared foreign keys.  Only order lines follow their order on
# delete or key change; every other reference restricts its parent.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("employees", "job_title", "positions"),
    ForeignKey("time_sheet", "employee_id", "employees"),
    ForeignKey("menu_level2", "menu_l1", "menu_level1"),
    ForeignKey("menu_level2", "meal", "meals"),
    ForeignKey("pos_orders", "waiter", "employees"),
    ForeignKey("pos_orders", "discount", "discounts"),
    ForeignKey("orders_details", "order_id", "pos_orders", cascades=True),
    ForeignKey("orders_details", "meal_id", "meals"),
    ForeignKey("bills", "order_id", "pos_orders"),
]

# The order columns an update may assign, in table order.
ORDER_VALUE_COLUMNS = ["waiter", "order_date", "discount", "status"]


@dataclass(frozen=True)
class Policy:
    """Domain literals: status values, roles allowed to open orders, texts.

    English is the default.  ``Policy.russian()`` serves data kept with the
    original Russian labels.
    """

    open_status: str = "open"
    billed_status: str = "billed"
    cancelled_status: str = "cancelled"
    allowed_roles: tuple[str, ...] = ("waiter", "administrator")
    audit_prefix: str = "Attempt to change closed order "
    discount_label_infix: str = " % discount with card "
    default_discount: int = 1

    @staticmethod
    def russian() -> "Policy":
        # Labels of the original Russian-language schema.
        return Policy(
            open_status="Заказ открыт",
            billed_status="Счет выдан для оплаты",
            allowed_roles=("Официант", "Администратор"),
            audit_prefix="Попытка изменить закрытый заказ ",
            discount_label_infix=" % скидка по карте ",
        )


DEFAULT_POLICY = Policy()

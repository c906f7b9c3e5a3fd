"""A small hand-made marketplace whose fact and marts were worked out by hand.

Every row is invented for the tests. Orders o1..o5 and the orphan item of o9
each exercise one rule: lost cents in allocation, the largest payment row
beating the largest type total, the highest review, padded postal prefixes,
NULL and zero prices, lateness on the promised day, missing payments and
lookups that fall back to the unknown member.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.schemas import TEXT_SOURCES, TYPED_SOURCES

CUSTOMERS = [
    ("c1", "u1", "1310", "alpha", "SP"),
    ("c2", "u1", "20040", "beta", "RJ"),
    ("c3", "u2", "99999", "gamma", "MG"),
]
SELLERS = [("s1", "1310", "alpha", "SP"), ("s2", "20040", "beta", "RJ")]
PRODUCTS = [
    ("p1", "livros", None, None, None, None, None, None, None),
    ("p2", "jogos", None, None, None, None, None, None, None),
    ("p3", None, None, None, None, None, None, None, None),
]
GEOLOCATION = [
    ("01310", -23.5, -46.6, None, "SP"),
    ("01310", -23.7, -46.8, "alpha", "SP"),
    ("20040", -22.9, -43.2, "beta", "RJ"),
]
TRANSLATION = [("livros", "books"), ("jogos", "games")]
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-30 23:50:00", None, None, "2017-02-04 00:10:00", "2017-02-10 00:00:00"),
    ("o2", "c2", "delivered", "2017-02-01 10:00:00", None, None, "2017-02-08 09:00:00", "2017-02-08 00:00:00"),
    ("o3", "c3", "canceled", "2017-02-15 12:00:00", None, None, "", "2017-03-01 00:00:00"),
    ("o4", "cX", "lost", "2017-04-03 08:00:00", None, None, "2017-04-06 08:00:00", ""),
    ("o5", "c1", "created", "2017-05-01 08:00:00", None, None, None, "2017-05-10 00:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2017-02-01 00:00:00", "10.00", "1.00"),
    ("o1", "2", "p1", "s1", "2017-02-01 00:00:00", "10.00", "1.00"),
    ("o1", "3", "p2", "s2", "2017-02-01 00:00:00", "10.00", "2.00"),
    ("o2", "1", "p2", "s1", "2017-02-03 00:00:00", "30.00", "5.00"),
    ("o2", "2", "p3", "s1", "2017-02-03 00:00:00", "", "5.00"),
    ("o3", "1", "p1", "s2", "2017-02-17 00:00:00", "0.00", "4.00"),
    ("o3", "2", "p1", "s2", "2017-02-17 00:00:00", "0.00", "4.00"),
    ("o4", "1", "pX", "sX", "2017-04-04 00:00:00", "20.00", "3.00"),
    ("o9", "1", "p1", "s1", "2017-04-04 00:00:00", "99.00", "9.00"),
]
PAYMENTS = [
    ("o1", "1", "voucher", "1", "30.00"),
    ("o1", "2", "voucher", "1", "30.00"),
    ("o1", "3", "credit_card", "3", "40.00"),
    ("o2", "1", "boleto", "1", "20.00"),
    ("o2", "2", "credit_card", "6", "20.00"),
    ("o3", "1", "debit_card", "1", "8.00"),
]
REVIEWS = [
    ("r1", "o1", "5", None, None, "2017-02-05 00:00:00", "2017-02-06 10:00:00"),
    ("r2", "o1", "2", None, None, "2017-02-05 00:00:00", "2017-02-06 11:00:00"),
    ("r3", "o2", "1", None, None, "2017-02-09 00:00:00", "2017-02-09 12:00:00"),
    ("r4", "o3", "1", None, None, "2017-03-02 00:00:00", None),
]

TABLES = {
    "market_orders": ORDERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "category_translation": TRANSLATION,
}

# Expected fact: sale_key, order_id, item_no, purchase and delivery date keys,
# customer, product, seller, status, payment, customer geo and seller geo keys,
# price, freight, allocated payment, instalments, review, promised and actual
# days, lateness.
FACT = [
    (1, "o1", 1, 20170130, 20170204, 1, 1, 1, 1, 1, 1, 1, "10.00", "1.00", "33.33", 3, 5, 11, 5, False),
    (2, "o1", 2, 20170130, 20170204, 1, 1, 1, 1, 1, 1, 1, "10.00", "1.00", "33.33", 3, 5, 11, 5, False),
    (3, "o1", 3, 20170130, 20170204, 1, 2, 2, 1, 1, 1, 2, "10.00", "2.00", "33.33", 3, 5, 11, 5, False),
    (4, "o2", 1, 20170201, 20170208, 2, 2, 1, 1, 2, 2, 1, "30.00", "5.00", "40.00", 6, 1, 7, 7, True),
    (5, "o2", 2, 20170201, 20170208, 2, 3, 1, 1, 2, 2, 1, None, "5.00", None, 6, 1, 7, 7, True),
    (6, "o3", 1, 20170215, -1, 3, 1, 2, 3, 4, -1, 2, "0.00", "4.00", "8.00", 1, 1, 14, None, False),
    (7, "o3", 2, 20170215, -1, 3, 1, 2, 3, 4, -1, 2, "0.00", "4.00", "8.00", 1, 1, 14, None, False),
    (8, "o4", 1, 20170403, 20170406, -1, -1, -1, -1, -1, -1, -1, "20.00", "3.00", None, None, None, None, 3, False),
]

REVENUE_BY_CATEGORY = [
    (None, 1, 1, None, None),
    ("jogos", 2, 2, "40.00", "20.00"),
    ("livros", 4, 2, "20.00", "5.00"),
]
ORDERS_BY_STATE = [
    ("MG", 1, 2, "0.00", "4.00", "0.00"),
    ("RJ", 1, 2, "30.00", "5.00", "30.00"),
    ("SP", 1, 3, "30.00", "1.33", "10.00"),
]
MONTHLY_SALES = [
    (2017, 1, "Janeiro", "2017-01-01", 1, 3, "30.00", "10.00"),
    (2017, 2, "Fevereiro", "2017-02-01", 2, 4, "30.00", "10.00"),
    (2017, 4, "Abril", "2017-04-01", 1, 1, "20.00", "20.00"),
]
SELLER_DELIVERY = [
    ("RJ", "s2", 1, 0, "0.00", "5.0", "11.0"),
    ("SP", "s1", 4, 2, "50.00", "6.0", "9.0"),
]
REVIEW_VS_DELIVERY = [
    (1, 2, "7.0", "7.0", "100.00"),
    (5, 3, "5.0", "11.0", "0.00"),
]


def write_tables(spark: SparkSession, folder: str, tables: dict | None = None) -> str:
    """Write the golden tables (or replacements) as ``{folder}/{name}.parquet``."""
    for name, rows in (tables or TABLES).items():
        if name in TEXT_SOURCES:
            schema = ", ".join(f"{c} string" for c in TEXT_SOURCES[name])
        else:
            schema = ", ".join(f"{c} {t}" for c, t in TYPED_SOURCES[name])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def normalise(rows) -> list[tuple]:
    """Rows as tuples with decimals, dates and times turned into text."""
    out = []
    for r in rows:
        out.append(tuple(str(v) if v is not None and not isinstance(v, (bool, int, str)) else v for v in r))
    return out

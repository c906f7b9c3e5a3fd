"""Source layouts, warehouse limits, code lists and unknown members.

Everything here is data about the model, not logic. Source tables arrive either
as all-text transaction files or as typed lookup files; the warehouse tables are
typed and keyed by dense surrogate keys with a ``-1`` unknown member.
"""

from __future__ import annotations

import datetime as _dt

# Raw transaction tables, every column text, in file order.
ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_ITEMS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
PAYMENTS_COLUMNS = (
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)
REVIEWS_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)

# Typed lookup files, as (name, Spark SQL type) in file order.
CUSTOMERS_SCHEMA = (
    ("customer_id", "string"),
    ("customer_unique_id", "string"),
    ("customer_zip_code_prefix", "string"),
    ("customer_city", "string"),
    ("customer_state", "string"),
)
SELLERS_SCHEMA = (
    ("seller_id", "string"),
    ("seller_zip_code_prefix", "string"),
    ("seller_city", "string"),
    ("seller_state", "string"),
)
PRODUCTS_SCHEMA = (
    ("product_id", "string"),
    ("product_category_name", "string"),
    ("product_name_lenght", "int"),
    ("product_description_lenght", "int"),
    ("product_photos_qty", "int"),
    ("product_weight_g", "int"),
    ("product_length_cm", "int"),
    ("product_height_cm", "int"),
    ("product_width_cm", "int"),
)
GEOLOCATION_SCHEMA = (
    ("geolocation_zip_code_prefix", "string"),
    ("geolocation_lat", "double"),
    ("geolocation_lng", "double"),
    ("geolocation_city", "string"),
    ("geolocation_state", "string"),
)
TRANSLATION_SCHEMA = (
    ("product_category_name", "string"),
    ("product_category_name_english", "string"),
)

# Source table name -> text columns (transactions) or typed schema (lookups).
TEXT_SOURCES = {
    "market_orders": ORDERS_COLUMNS,
    "order_items": ORDER_ITEMS_COLUMNS,
    "order_payments": PAYMENTS_COLUMNS,
    "order_reviews": REVIEWS_COLUMNS,
}
TYPED_SOURCES = {
    "customers": CUSTOMERS_SCHEMA,
    "sellers": SELLERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "geolocation": GEOLOCATION_SCHEMA,
    "category_translation": TRANSLATION_SCHEMA,
}

# Staging table name for each raw transaction table.
STAGING_TABLES = {
    "market_orders": "stg_orders",
    "order_items": "stg_order_items",
    "order_payments": "stg_order_payments",
    "order_reviews": "stg_order_reviews",
}

# Target type of each staged text column that is parsed when the fact is built.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
STAGED_TYPES = {
    "market_orders": {
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    "order_items": {
        "order_item_id": "int",
        "shipping_limit_date": "timestamp",
        "price": "money",
        "freight_value": "money",
    },
    "order_payments": {
        "payment_sequential": "int",
        "payment_installments": "int",
        "payment_value": "money",
    },
    "order_reviews": {
        "review_score": "int",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
}

# Money is stored as decimal(10,2); amounts must stay below this bound.
MONEY_TYPE = "decimal(10,2)"
MONEY_LIMIT = "100000000.00"

# Order status code list with Portuguese descriptions, keys 1..8 in this order.
ORDER_STATUS_CODES = (
    ("delivered", "Entregue"),
    ("shipped", "Enviado"),
    ("canceled", "Cancelado"),
    ("unavailable", "Indisponível"),
    ("invoiced", "Faturado"),
    ("processing", "Em Processamento"),
    ("created", "Criado"),
    ("approved", "Aprovado"),
)
# Payment type code list with Portuguese descriptions, keys 1..5 in this order.
PAYMENT_TYPE_CODES = (
    ("credit_card", "Cartão de Crédito"),
    ("boleto", "Boleto Bancário"),
    ("voucher", "Voucher / Vale"),
    ("debit_card", "Cartão de Débito"),
    ("not_defined", "Não Definido"),
)
ORDER_STATUSES = tuple(code for code, _ in ORDER_STATUS_CODES)
PAYMENT_TYPES = tuple(code for code, _ in PAYMENT_TYPE_CODES)
# Description stored with the unknown member of both code lists ("not applicable").
CODE_UNKNOWN_DESCRIPTION = "Não Aplicável"

# Portuguese month names, January to December.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
# Portuguese weekday names, Sunday (0) to Saturday (6).
WEEKDAY_NAMES = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)

# Default calendar range of the date dimension, both ends included.
CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2019, 12, 31)

UNKNOWN_KEY = -1

# Unknown member of each dimension: column -> value (missing columns are NULL).
UNKNOWN_CUSTOMER = {
    "customer_id": "N/A",
    "customer_unique_id": "N/A",
    "city": "N/A",
    "state": "NA",
    "zip_prefix": "00000",
}
UNKNOWN_SELLER = {"seller_id": "N/A", "city": "N/A", "state": "NA", "zip_prefix": "00000"}
UNKNOWN_PRODUCT = {"product_id": "N/A", "category": "sem_categoria", "category_en": "unknown"}
UNKNOWN_GEOGRAPHY = {"zip_prefix": "00000", "city": "N/A", "state": "NA"}
UNKNOWN_DATE = {
    "date": _dt.date(1900, 1, 1),
    "day": 1,
    "month": 1,
    "year": 1900,
    "quarter": 1,
    "weekday_name": "N/A",
    "month_name": "N/A",
    "is_weekend": False,
}

# Placeholders of the opt-in category defaulting ("no category" / English).
DEFAULT_CATEGORY = "sem_categoria"
DEFAULT_CATEGORY_EN = "unknown"

# Warehouse text limits: (source table, source column) -> maximum characters.
TEXT_LIMITS = {
    ("customers", "customer_id"): 50,
    ("customers", "customer_unique_id"): 50,
    ("customers", "customer_city"): 100,
    ("customers", "customer_state"): 2,
    ("customers", "customer_zip_code_prefix"): 10,
    ("sellers", "seller_id"): 50,
    ("sellers", "seller_city"): 100,
    ("sellers", "seller_state"): 2,
    ("sellers", "seller_zip_code_prefix"): 10,
    ("products", "product_id"): 50,
    ("products", "product_category_name"): 100,
    ("geolocation", "geolocation_zip_code_prefix"): 10,
    ("geolocation", "geolocation_city"): 100,
    ("geolocation", "geolocation_state"): 2,
}
# Money columns checked against MONEY_LIMIT.
MONEY_COLUMNS = (
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
)
# Columns the warehouse requires to be present, per source table.
REQUIRED_COLUMNS = (
    ("market_orders", "order_id"),
    ("market_orders", "customer_id"),
    ("market_orders", "order_status"),
    ("market_orders", "order_purchase_timestamp"),
    ("order_items", "order_id"),
    ("order_items", "order_item_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("customers", "customer_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("geolocation", "geolocation_zip_code_prefix"),
)

# Output column order of the sales fact.
FACT_COLUMNS = (
    "sale_key",
    "order_id",
    "item_no",
    "purchase_date_key",
    "delivery_date_key",
    "customer_key",
    "product_key",
    "seller_key",
    "status_key",
    "payment_key",
    "customer_geo_key",
    "seller_geo_key",
    "price",
    "freight",
    "allocated_payment",
    "installments",
    "review_score",
    "promised_days",
    "actual_days",
    "is_late",
)
# Fact keys that fall back to the unknown member on a failed lookup.
FACT_LOOKUP_KEYS = (
    "delivery_date_key",
    "customer_key",
    "product_key",
    "seller_key",
    "status_key",
    "payment_key",
    "customer_geo_key",
    "seller_geo_key",
)

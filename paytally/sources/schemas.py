"""Declared schemas for all sources and feeds. All columns are nullable."""

Columns = dict[str, str]

SOURCES: dict[str, Columns] = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Geolocation is landed when it is delivered, with inferred types, but no model reads it.
KNOWN_SOURCES = (*SOURCES, "geolocation")

_CHANGE_LOG_COLUMNS: Columns = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

# Append-only tables: delivered CSV files (one per row) and the two change logs.
FEEDS: dict[str, Columns] = {
    "csv_files": {
        "file_id": "bigint",
        "source_name": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "order_updates": _CHANGE_LOG_COLUMNS | SOURCES["orders"],
    "payment_updates": _CHANGE_LOG_COLUMNS
    | {"change_kind": "string"}
    | SOURCES["order_payments"],
}

# SQL predicate matching delete events in ``payment_updates``.
IS_DELETE = "change_kind <=> 'delete'"


def table_name(name: str) -> str:
    """Return the stored table name of a source or feed."""
    return name if name in FEEDS else f"raw_{name}"


def get_schema_ddl(name: str) -> str:
    """Return the schema of a source or feed as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in (SOURCES | FEEDS)[name].items()
    )

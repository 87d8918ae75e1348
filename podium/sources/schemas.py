"""Declared schemas of the marketplace tables.

Every table is read with one of these schemas instead of an inferred one, so a
file that drifts from the declared types is caught at load time rather than
silently widened or cast.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def _schema(*cols: tuple[str, DataType, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in cols])


_PERSON = (
    ("first_name", StringType(), False),
    ("last_name", StringType(), False),
    ("email", StringType(), False),
    ("phone", StringType(), True),
)

CLIENT = _schema(("client_id", LongType(), False), *_PERSON)

PHOTOGRAPHER = _schema(
    ("photographer_id", LongType(), False),
    *_PERSON,
    ("specialty", StringType(), True),
    ("experience", StringType(), True),
    ("about", StringType(), True),
    ("photo_path", StringType(), True),
)

SPORT = _schema(("sport_id", ByteType(), False), ("name", StringType(), False))

_EVENT_BODY = (
    ("name", StringType(), False),
    ("sport_id", ByteType(), True),
    ("start_date", DateType(), True),
    ("end_date", DateType(), True),
    ("venue", StringType(), True),
    ("organizer", StringType(), True),
)

SPORT_EVENT = _schema(("event_id", LongType(), False), *_EVENT_BODY)

# Proposed events waiting for approval; written by add_event_requests.
EVENT_REQUEST = _schema(("request_id", LongType(), False), *_EVENT_BODY)

PHOTO_PACKAGE = _schema(
    ("package_id", LongType(), False),
    ("photographer_id", LongType(), False),
    ("name", StringType(), True),
    ("price", MONEY, True),
    ("coverage", StringType(), True),
    ("description", StringType(), True),
)

ENROLLMENT = _schema(("event_id", LongType(), False), ("photographer_id", LongType(), False))

# The seven athlete-detail columns that older purchase files may lack.
PURCHASE_DETAILS = (
    ("athlete", StringType(), True),
    ("age", IntegerType(), True),
    ("category", StringType(), True),
    ("division", StringType(), True),
    ("team", StringType(), True),
    ("races", StringType(), True),
    ("payment_method", StringType(), True),
)

PURCHASE = _schema(
    ("purchase_id", LongType(), False),
    ("package_id", LongType(), True),
    ("client_id", LongType(), True),
    ("event_id", LongType(), True),
    ("purchase_date", DateType(), True),
    ("delivered", BooleanType(), True),
    *PURCHASE_DETAILS,
)

DELIVERED_PHOTO = _schema(
    ("photo_id", LongType(), False),
    ("photo_date", DateType(), True),
    ("path", StringType(), True),
    ("purchase_id", LongType(), True),
    ("photographer_id", LongType(), True),
)

PORTFOLIO_PHOTO = _schema(
    ("photo_id", LongType(), False),
    ("photographer_id", LongType(), True),
    ("path", StringType(), True),
)

# One profile photo per photographer; written by photo ingestion.
PROFILE_PHOTO = _schema(
    ("photographer_id", LongType(), False),
    ("photo_date", DateType(), True),
    ("path", StringType(), True),
)

REGISTRATION = _schema(
    ("seq", LongType(), False),
    ("submitted_at", TimestampType(), False),
    ("first_name", StringType(), True),
    ("last_name", StringType(), True),
    ("email", StringType(), True),
    ("phone", StringType(), True),
    ("role", StringType(), True),
)

PURCHASE_REQUEST = _schema(
    ("seq", LongType(), False),
    ("submitted_at", TimestampType(), False),
    ("package_id", LongType(), True),
    ("client_id", LongType(), True),
    ("event_id", LongType(), True),
    ("athlete", StringType(), True),
    ("age", StringType(), True),
    ("category", StringType(), True),
    ("division", StringType(), True),
    ("team", StringType(), True),
    ("races", StringType(), True),
    ("payment_method", StringType(), True),
    ("photographer_id", LongType(), True),
    ("package_name", StringType(), True),
    ("package_price", MONEY, True),
    ("photographer_name", StringType(), True),
)

PHOTO_UPLOAD = _schema(
    ("seq", LongType(), False),
    ("upload_id", LongType(), False),
    ("uploaded_at", TimestampType(), False),
    ("path", StringType(), False),
    ("kind", StringType(), True),
    ("photographer_id", LongType(), True),
    ("purchase_id", LongType(), True),
    ("size_bytes", LongType(), False),
)

# Stored tables, then the request logs the change jobs consume, in load order.
STORED = {
    "client": CLIENT,
    "photographer": PHOTOGRAPHER,
    "sport": SPORT,
    "sport_event": SPORT_EVENT,
    "photo_package": PHOTO_PACKAGE,
    "enrollment": ENROLLMENT,
    "purchase": PURCHASE,
    "delivered_photo": DELIVERED_PHOTO,
    "portfolio_photo": PORTFOLIO_PHOTO,
}
REQUEST_LOGS = {
    "registration": REGISTRATION,
    "purchase_request": PURCHASE_REQUEST,
    "photo_upload": PHOTO_UPLOAD,
}
# Tables the change jobs create when the store has none yet.
DERIVED = {
    "event_request": EVENT_REQUEST,
    "profile_photo": PROFILE_PHOTO,
}
SCHEMAS = {**STORED, **REQUEST_LOGS, **DERIVED}

# Generated key of each table that has one.
KEYS = {
    "client": "client_id",
    "photographer": "photographer_id",
    "sport": "sport_id",
    "sport_event": "event_id",
    "event_request": "request_id",
    "photo_package": "package_id",
    "purchase": "purchase_id",
    "delivered_photo": "photo_id",
    "portfolio_photo": "photo_id",
    "profile_photo": "photographer_id",
}

# Foreign keys of the store: (child, column, parent, on delete).  "cascade"
# removes the child rows; "set_null" clears the reference.
FOREIGN_KEYS = [
    ("photo_package", "photographer_id", "photographer", "cascade"),
    ("enrollment", "event_id", "sport_event", "cascade"),
    ("enrollment", "photographer_id", "photographer", "cascade"),
    ("purchase", "package_id", "photo_package", "set_null"),
    ("purchase", "client_id", "client", "set_null"),
    ("purchase", "event_id", "sport_event", "set_null"),
    ("delivered_photo", "purchase_id", "purchase", "set_null"),
    ("delivered_photo", "photographer_id", "photographer", "set_null"),
    ("portfolio_photo", "photographer_id", "photographer", "set_null"),
]

"""Record shapes, enum values and topic names of the order platform."""

from __future__ import annotations

from pyspark.sql import types as T

# Order status names, in lifecycle order (the enum of the order domain).
STATUSES = [
    "PLACED",
    "ACCEPTED",
    "PREPARING",
    "READY",
    "PICKED_UP",
    "DELIVERED",
    "CANCELLED",
    "DELIVERY_FAILED",
]

# Statuses after which an order is finished.
TERMINAL_STATUSES = ["DELIVERED", "DELIVERY_FAILED", "CANCELLED"]

# Statuses that close an order in the completion join (cancellation is not one).
COMPLETION_STATUSES = ["DELIVERED", "DELIVERY_FAILED"]

# The legal status transitions of an order: (from, to).
LIFECYCLE_EDGES = [
    ("PLACED", "ACCEPTED"),
    ("ACCEPTED", "PREPARING"),
    ("PREPARING", "READY"),
    ("READY", "PICKED_UP"),
    ("PICKED_UP", "DELIVERED"),
    ("PICKED_UP", "DELIVERY_FAILED"),
]

# Tie-break rank of a status among events with the same time.
STATUS_TIE_RANK = {"PLACED": 0, "ACCEPTED": 1, "PREPARING": 2, "READY": 3, "PICKED_UP": 4}

# The four complete lifecycle paths an order can take.
LIFECYCLE_PATHS = {
    "HAPPY_PATH": ["PLACED", "ACCEPTED", "PREPARING", "READY", "PICKED_UP", "DELIVERED"],
    "DELIVERY_FAILED": ["PLACED", "ACCEPTED", "PREPARING", "READY", "PICKED_UP", "DELIVERY_FAILED"],
    "CANCELLED_EARLY": ["PLACED", "CANCELLED"],
    "CANCELLED_LATE": ["PLACED", "ACCEPTED", "CANCELLED"],
}

VEHICLE_TYPES = ["BICYCLE", "MOTORCYCLE", "CAR", "SCOOTER"]

# Topic names.
PLACED_TOPIC = "food.orders.placed"
STATUS_TOPIC = "food.orders.status-updated"
CANCELLED_TOPIC = "food.orders.cancelled"
REQUEST_TOPIC = "food.orders.order-request"
REPLY_TOPIC = "food.orders.reply"
DLQ_TOPIC = "food.orders.dlq"
ANALYTICS_TOPIC = "food.orders.analytics"
HELLO_TOPIC = "intro.hello"
INTRO_EVENTS_TOPIC = "intro.events"
ORDER_TOPICS = [PLACED_TOPIC, STATUS_TOPIC, CANCELLED_TOPIC]

# Partitions of the topics that order events are published on.
TOPIC_PARTITIONS = {PLACED_TOPIC: 12, STATUS_TOPIC: 12, CANCELLED_TOPIC: 3}

# Header names used by the producers and the dead-letter publisher.
TYPE_HEADER = "__TypeId__"
REPLY_TOPIC_HEADER = "kafka_replyTopic"
CORRELATION_HEADER = "kafka_correlationId"
DLT_TOPIC_HEADER = "kafka_dlt-original-topic"
DLT_PARTITION_HEADER = "kafka_dlt-original-partition"
DLT_OFFSET_HEADER = "kafka_dlt-original-offset"
DLT_ERROR_HEADER = "kafka_dlt-exception-message"

# Payload class names carried in the type header, by event kind.
EVENT_CLASS = {
    "placed": "OrderPlacedEvent",
    "status": "OrderStatusUpdatedEvent",
    "cancelled": "OrderCancelledEvent",
}
TYPE_HEADER_PREFIX = "orders.domain.event."

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("headers", HEADERS),
    ]
)

_ENVELOPE = [
    T.StructField("key", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]

PLACED = T.StructType(
    _ENVELOPE
    + [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("total_amount", MONEY),
        T.StructField("placed_at", T.TimestampNTZType()),
    ]
)

STATUS = T.StructType(
    _ENVELOPE
    + [
        T.StructField("order_id", T.StringType()),
        T.StructField("previous_status", T.StringType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("courier_id", T.StringType()),
    ]
)

CANCELLED = T.StructType(
    _ENVELOPE
    + [
        T.StructField("order_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("cancelled_at", T.TimestampNTZType()),
    ]
)

# JSON field names (camelCase on the wire) and our column names, per event kind.
WIRE_FIELDS = {
    "placed": [
        ("orderId", "order_id"),
        ("customerId", "customer_id"),
        ("restaurantId", "restaurant_id"),
        ("items", "items"),
        ("totalAmount", "total_amount"),
        ("placedAt", "placed_at"),
    ],
    "status": [
        ("orderId", "order_id"),
        ("previousStatus", "previous_status"),
        ("newStatus", "new_status"),
        ("updatedAt", "updated_at"),
        ("courierId", "courier_id"),
    ],
    "cancelled": [
        ("orderId", "order_id"),
        ("reason", "reason"),
        ("cancelledAt", "cancelled_at"),
    ],
}

TOPIC_KIND = {PLACED_TOPIC: "placed", STATUS_TOPIC: "status", CANCELLED_TOPIC: "cancelled"}

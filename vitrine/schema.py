"""Schemas shared by every job: the topic record, the decoded event and options."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen payload fields, in the tracker's order.
EVENT_FIELDS = (
    "id",
    "time_stamp",
    "ip",
    "user_agent",
    "resolution",
    "device_id",
    "api_version",
    "store_id",
    "local_time",
    "show_recommendation",
    "current_url",
    "referrer_url",
    "email_address",
    "collection",
    "product_id",
    "option",
)

_FIELD_TYPES = {
    "time_stamp": LongType(),
    "option": ArrayType(MapType(StringType(), StringType())),
}

EVENT_SCHEMA = StructType(
    [StructField(name, _FIELD_TYPES.get(name, StringType())) for name in EVENT_FIELDS]
)

# Columns of a Kafka record, as Spark's Kafka source delivers them.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A record's position in the topic; rows equal on these are copies of one record.
POSITION = ("topic", "partition", "offset")

# Arrival order of records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

# Keys of an option map that are stored, in storage order.
OPTION_KEYS = (
    "option_label",
    "option_id",
    "value_label",
    "value_id",
    "quality",
    "quality_label",
)

# Name given to a missing country or referrer in reports and dimensions.
UNKNOWN = "Unknown"

# Family given to a user agent that no rule matches.
OTHER = "Other"

DEFAULT_TOPIC = "product_view"

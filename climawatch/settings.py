"""Defaults shared by the jobs: window geometry, watermark and wire names."""

# Sliding event-time windows: one minute long, starting every 30 seconds,
# aligned to the Unix epoch. Each timed reading falls in two windows.
WINDOW_DURATION = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WINDOW_SECONDS = 60
SLIDE_SECONDS = 30

# The event-time watermark trails the greatest event time seen by this much.
WATERMARK_DELAY = "10 seconds"
WATERMARK_SECONDS = 10

# Micro-batch interval of the long-running publisher.
PUBLISH_INTERVAL = "30 seconds"

# Field names of the reading payload on the wire.
WIRE_TIMESTAMP = "timestamp"
WIRE_TEMPERATURE = "temperature"
WIRE_HUMIDITY = "humidity"
WIRE_SENSOR = "number_of_sensors"

# DDL of the reading payload: the epoch is kept as text so that a number, a
# quoted number or junk can all be judged after parsing.
READING_PAYLOAD_DDL = (
    "timestamp string, temperature int, humidity int, number_of_sensors int"
)

# DDL of an alert payload as published (the sensor id is optional).
ALERT_PAYLOAD_DDL = (
    "window struct<start: string, end: string>, sensor_id int, "
    "t_avg double, h_avg double, code int, message string"
)

# Schema of a message-log record, for both topics.
RECORD_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Columns of the rule table, in order.
RULE_COLUMNS = [
    "id", "humidity_min", "humidity_max", "temperature_min", "temperature_max", "code", "message",
]

# Timestamps inside published JSON: UTC with milliseconds and a literal Z.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Valid instants: 0001-01-01T00:00:00Z up to 9999-12-31T23:59:59Z, in epoch seconds.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# Largest rule table joined by broadcast; larger tables use the bucketed range join.
MAX_BROADCAST_RULES = 100_000

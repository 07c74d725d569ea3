"""Fixed values of the telemetry domain."""

from __future__ import annotations

import datetime as _dt

# Sensor types, and the id substring that identifies each, tested in this order.
SENSOR_TYPES = ("temperature", "humidity", "motion")
TYPE_MARKERS = (
    ("temp_sensor", "temperature"),
    ("humidity_sensor", "humidity"),
    ("motion_sensor", "motion"),
)

# Stored table of each type, and the unit each reading carries.
TABLE_OF_TYPE = {
    "temperature": "temperature_readings",
    "humidity": "humidity_readings",
    "motion": "motion_events",
}
TYPE_OF_TABLE = {v: k for k, v in TABLE_OF_TYPE.items()}
STORED_TABLES = ("temperature_readings", "humidity_readings", "motion_events")
UNIT_OF_TYPE = {"temperature": "celsius", "humidity": "percent", "motion": "boolean"}

# Valid value range per type, inclusive; motion has none.
VALID_RANGE = {"temperature": (15.0, 30.0), "humidity": (30.0, 70.0)}

# Alert limits (low, high); comparisons are strict.
ALERT_LIMITS = {"temperature": (18.0, 28.0), "humidity": (35.0, 65.0)}

# Dashboard gauge: range (low, high) and the marker value.
GAUGE_RANGE = {"temperature": (15.0, 30.0), "humidity": (30.0, 70.0)}
GAUGE_MARKER = {"temperature": 28.0, "humidity": 65.0}
# Band cuts at 33% and 66% of the gauge range, as exact decimals.
GAUGE_CUTS = {"temperature": (19.95, 24.9), "humidity": (43.2, 56.4)}

# Retention in days per stored table.
RETENTION_DAYS = {"temperature_readings": 30, "humidity_readings": 30, "motion_events": 7}

# Store constraints.
MAX_SENSOR_ID_LENGTH = 50
VALUE_LIMIT = 1000  # decimal(5,2) holds magnitudes below this

# Message topics of the broker path.
MESSAGE_TOPICS = ("temperature_data", "humidity_data", "motion_data")

# Validation and store messages.
ERR_SENSOR_TYPE = "Invalid sensor type"
ERR_MISSING = "Missing required fields"
ERR_VALUE_TYPE = "Invalid value type"
ERR_TOO_LONG = "Value too long"
ERR_OVERFLOW = "Numeric overflow"
ERR_BOOLEAN = "Invalid boolean"
ERR_UNREGISTERED = "Unregistered sensor"
ERR_UNREADABLE = "Unreadable record"
ERR_BAD_TIMESTAMP = "Bad timestamp"
ERR_EMPTY = "Empty message"
ERR_NOT_UTF8 = "Not UTF-8"

# Default "now" of the analytics jobs, and default calendar of partitions.
DEFAULT_AS_OF = _dt.datetime(2025, 2, 1, 0, 0, 0)
DEFAULT_CALENDAR_START = _dt.datetime(2024, 11, 1)
DEFAULT_CALENDAR_MONTHS = 3

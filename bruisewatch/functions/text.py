"""Text patterns of the wire formats, as Spark regular expressions.

Gateway packets: ``P,G:x,y,z,A:x,y,z,Q:x,y,z,w`` (legacy firmware puts a
signed RSSI after ``P``). A value is any run of digits, dots and minus signs;
the match is anchored at the start only, so trailing text is ignored.

Broker motion messages: 12 comma-separated fields, the first a time
``yyyy-MM-dd HH:mm:ss`` with an optional fraction of one to six digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One packet value: a non-empty run of digits, dots and minus signs.
VALUE = r"[0-9.\-]+"
PACKET_PATTERN = (rf"^{VALUE},G:{VALUE},{VALUE},{VALUE},A:{VALUE},{VALUE},{VALUE},"
                  rf"Q:{VALUE},{VALUE},{VALUE},{VALUE}")
LEGACY_PACKET_PATTERN = (rf"^{VALUE},-?[0-9]+,G:{VALUE},{VALUE},{VALUE},A:{VALUE},{VALUE},{VALUE},"
                         rf"Q:{VALUE},{VALUE},{VALUE},{VALUE}")
# Strict forms of the same layouts: every field already reads as its type
# (integer counter and RSSI, decimal values) and the last value is not followed
# by more value characters. A payload matching the loose pattern is accepted
# exactly when it matches the strict one.
_INT = r"-?[0-9]+"
_DEC = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
STRICT_PACKET = (rf"^{_INT},G:{_DEC},{_DEC},{_DEC},A:{_DEC},{_DEC},{_DEC},"
                 rf"Q:{_DEC},{_DEC},{_DEC},{_DEC}(?![0-9.\-])")
STRICT_LEGACY_PACKET = (rf"^{_INT},{_INT},G:{_DEC},{_DEC},{_DEC},A:{_DEC},{_DEC},{_DEC},"
                        rf"Q:{_DEC},{_DEC},{_DEC},{_DEC}(?![0-9.\-])")
# Whole-string forms accepted as integer and as decimal number.
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MESSAGE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Topic kinds, matched as case-sensitive substrings of the whole topic.
LINE_KIND = "prod_line"
MOTION_KIND = "movement_sensor_data"


def packet_fields(payload: Column, pattern: str) -> Column:
    """The matched prefix of a packet split into its fields, or null when it
    does not match (or the payload is null)."""
    prefix = F.regexp_extract(payload, pattern, 0)
    return F.when(payload.isNull() | (prefix == ""), F.lit(None)).otherwise(
        F.split(F.regexp_replace(prefix, "[GAQ]:", ""), ","))


def as_integer(text: Column) -> Column:
    """Integer value of a whole-string integer, else null."""
    return F.when(text.rlike(INTEGER), text.try_cast("long"))


def as_decimal(text: Column) -> Column:
    """Double value of a whole-string decimal number, else null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def as_message_time(text: Column) -> Column:
    """Timestamp of a message time field, else null."""
    return F.when(text.rlike(MESSAGE_TIME), text.try_cast("timestamp_ntz"))


def topic_address(topic: Column) -> Column:
    """Second '/'-separated segment of a topic, null if absent."""
    return F.get(F.split(topic, "/"), 1)


def line_label(payload: Column) -> Column:
    """Payload up to its first comma, verbatim."""
    return F.substring_index(payload, ",", 1)

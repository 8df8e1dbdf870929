"""Declared schemas of every input table, so no scan infers types."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Short field names used by the point store, in payload order.
POINT_FIELDS = ["g_x", "g_y", "g_z", "a_x", "a_y", "a_z", "q_x", "q_y", "q_z", "q_w"]
# Long channel names used by recordings, in the same order.
CHANNELS = ["gyro_x", "gyro_y", "gyro_z", "accel_x", "accel_y", "accel_z",
            "quat_x", "quat_y", "quat_z", "quat_w"]
GYRO = CHANNELS[0:3]
ACCEL = CHANNELS[3:6]
QUAT = CHANNELS[6:10]
SHORT_TO_LONG = dict(zip(POINT_FIELDS, CHANNELS))
# Tags and time that identify a stored point.
POINT_IDENTITY = ["measurement", "address", "production_line", "_time"]

SENSOR_MESSAGES = _schema(("arrival_seq", LongType()), ("topic", StringType()),
                          ("payload", StringType()))
PACKET_LOG = _schema(("address", StringType()), ("received_at", TimestampNTZType()),
                     ("payload", StringType()))
RECORDINGS = _schema(("recording_id", LongType()), ("_time", TimestampNTZType()),
                     ("packet_id", LongType()),
                     *[(c, DoubleType()) for c in CHANNELS], ("action", StringType()))
RECORDING_CSV = _schema(("_time", TimestampNTZType()), ("packet_id", LongType()),
                        *[(c, DoubleType()) for c in CHANNELS])
POINTS = _schema(("measurement", StringType()), ("address", StringType()),
                 ("production_line", StringType()), ("_time", TimestampNTZType()),
                 ("packet_id", LongType()), *[(c, DoubleType()) for c in POINT_FIELDS])
DEVICE_REGISTRY = _schema(("address", StringType()), ("production_line", StringType()),
                          ("registered_at", TimestampNTZType()))
MATERIAL_CURVES = _schema(("curve_id", StringType()), ("knot", IntegerType()),
                          ("deformation_mm", DoubleType()), ("force_n", DoubleType()))
RADIO_SURVEY = _schema(("survey_id", LongType()), ("distance", IntegerType()),
                       ("rssi", IntegerType()), ("timestamp", TimestampNTZType()),
                       ("type", StringType()))
BLE_SCANS = _schema(("capture_id", LongType()), ("distance", IntegerType()),
                    ("scanned_at", TimestampNTZType()), ("name", StringType()),
                    ("address", StringType()), ("rssi", IntegerType()))
POWER_RUNS = _schema(("run_id", LongType()), ("battery_level", DoubleType()),
                     ("frequency", IntegerType()), ("started_at", TimestampNTZType()))
POWER_LOG = _schema(("run_id", LongType()), ("reading", DoubleType()),
                    ("value", DoubleType()), ("date", StringType()),
                    ("time", StringType()), ("fractional_seconds", DoubleType()))

TABLES = {
    "sensor_messages": SENSOR_MESSAGES,
    "packet_log": PACKET_LOG,
    "recordings": RECORDINGS,
    "points": POINTS,
    "device_registry": DEVICE_REGISTRY,
    "material_curves": MATERIAL_CURVES,
    "radio_survey": RADIO_SURVEY,
    "ble_scans": BLE_SCANS,
    "power_runs": POWER_RUNS,
    "power_log": POWER_LOG,
}

__all__ = ["TABLES", "CHANNELS", "POINT_FIELDS", "SHORT_TO_LONG", "POINT_IDENTITY",
           "GYRO", "ACCEL", "QUAT", "BooleanType", "DateType"]

"""Fixed telemetry schema and the column names used across the library.

Every reading has 27 fields: engine id, cycle, three operating settings,
21 sensors and the engine's final lifetime.  CSV files carry them by
position, JSON messages by key (the lifetime travels under ``MaxCycle``).
"""

from __future__ import annotations

from pyspark.sql import types as T

SETTING_COLUMNS = [f"setting{i}" for i in range(1, 4)]
SENSOR_COLUMNS = [f"s{i}" for i in range(1, 22)]
FLOAT_COLUMNS = SETTING_COLUMNS + SENSOR_COLUMNS
TELEMETRY_COLUMNS = ["id", "cycle", *FLOAT_COLUMNS, "max_cycle"]

# JSON key of each telemetry column; only the lifetime is renamed.
JSON_KEYS = {c: c for c in TELEMETRY_COLUMNS}
JSON_KEYS["max_cycle"] = "MaxCycle"

TELEMETRY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("cycle", T.IntegerType())]
    + [T.StructField(c, T.FloatType()) for c in FLOAT_COLUMNS]
    + [T.StructField("max_cycle", T.IntegerType())]
)

# Columns of a message topic, batch table or file stand-in alike.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

LIFETIME_SCHEMA = T.StructType([T.StructField("lifetime", T.DoubleType())])

TELEMETRY_TOPIC = "engine-telemetry"
ALERT_TOPIC = "alert"

# Health report columns, in output order.
REPORT_COLUMNS = [
    "id",
    "cycle",
    "max_cycle",
    "alpha_2p",
    "beta_2p",
    "alpha_3p",
    "beta_3p",
    "gamma_3p",
    "p_failure_2p",
    "p_failure_3p",
    "rul_est_2p",
    "rul_est_3p",
    "status",
    "rel_error_2p",
    "rel_error_3p",
]

# Columns of the health report CSV that operators open.
REPORT_CSV_COLUMNS = [
    "id",
    "cycle",
    "p_failure_2p",
    "p_failure_3p",
    "rul_est_2p",
    "rul_est_3p",
    "status",
    "rel_error_2p",
    "rel_error_3p",
]

REPORT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("p_failure_2p", T.DoubleType()),
        T.StructField("p_failure_3p", T.DoubleType()),
        T.StructField("rul_est_2p", T.IntegerType()),
        T.StructField("rul_est_3p", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rel_error_2p", T.DoubleType()),
        T.StructField("rel_error_3p", T.DoubleType()),
    ]
)

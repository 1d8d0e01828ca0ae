"""Column lists and schemas shared by readers, operators and sinks."""

from pyspark.sql import types as T

# The eleven columns of a received-message table, in the upstream order.
MESSAGE_COLUMNS = [
    "row_key",
    "mobile_id",
    "event_time",
    "app_name",
    "suspected_app_name",
    "msg",
    "main_call_no",
    "abnormal_label",
    "hashcode",
    "the_date",
    "file_no",
]

MESSAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in MESSAGE_COLUMNS])

PARTITION_COLUMNS = ["the_date", "file_no"]

# Result ("master") and delivery tables: four data columns, then the partitions.
RESULT_COLUMNS = ["mobile_id", "time_slot", "date_slot", "rule_hit", "the_date", "file_no"]
RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RESULT_COLUMNS])

# Audit table: the result columns plus the raw time and text, not partitioned.
AUDIT_COLUMNS = [
    "mobile_id",
    "event_time",
    "msg",
    "time_slot",
    "date_slot",
    "rule_hit",
    "the_date",
    "file_no",
]

RULE_COLUMNS = [
    ("id", T.LongType()),
    ("rule_id", T.StringType()),
    ("level_1_forward_rule_content", T.StringType()),
    ("level_2_forward_rule_content", T.StringType()),
    ("level_3_forward_rule_content", T.StringType()),
    ("level_1_backward_rule_content", T.StringType()),
    ("class_label_ch", T.StringType()),
    ("class_label_en", T.StringType()),
    ("domain_label_ch", T.StringType()),
    ("domain_label_en", T.StringType()),
    ("rule_level", T.IntegerType()),
    ("upper_id", T.StringType()),
    ("is_active", T.IntegerType()),
    ("ext_info", T.StringType()),
    ("create_time", T.StringType()),
    ("update_time", T.StringType()),
]
RULE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RULE_COLUMNS])

FORWARD_COLUMNS = [
    "level_1_forward_rule_content",
    "level_2_forward_rule_content",
    "level_3_forward_rule_content",
]
VETO_COLUMN = "level_1_backward_rule_content"

COHORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("mobile_id", "back_date", "pt")]
)

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("reviewer", T.StringType(), True),
        T.StructField("reviewed_at", T.TimestampType(), True),
        T.StructField("verdict", T.StringType(), True),
        T.StructField("true_labels", T.StringType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

LABEL_CODE_SCHEMA = T.StructType(
    [T.StructField("label", T.StringType(), True), T.StructField("code", T.StringType(), True)]
)

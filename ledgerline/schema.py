"""Column lists and schemas of the credit-record workload.

Record columns follow the landed layout of a credit record; the cleansed
layout drops the two coded columns and appends the four decoded ones.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a record must carry for the cleanse to keep it, in the order the
# cleanse checks them.
REQUIRED_COLUMNS = (
    "Purpose",
    "Existing_account",
    "Property",
    "Personal_status",
    "Credit_amount",
    "Installment_plans",
)

# The two coded columns and the fields decoded from each.
CODED_COLUMNS = ("Existing_account", "Purpose")
DECODED_COLUMNS = ("Month", "Days", "File_month", "Version")

# Attributes whose codes the code dictionary labels.
LABELLED_ATTRIBUTES = (
    "Credit_history",
    "Savings",
    "Employment",
    "Personal_status",
    "Other_debtors",
    "Property",
    "Installment_plans",
    "Housing",
    "Job",
)

# One record as a sender produces it (a CSV line of the partner feed).
RECORD_FIELDS = (
    ("Record_id", T.LongType()),
    ("Customer_id", T.LongType()),
    ("Existing_account", T.StringType()),
    ("Duration", T.StringType()),
    ("Credit_history", T.StringType()),
    ("Purpose", T.StringType()),
    ("Credit_amount", T.StringType()),
    ("Savings", T.StringType()),
    ("Employment", T.StringType()),
    ("Installment_rate", T.IntegerType()),
    ("Personal_status", T.StringType()),
    ("Other_debtors", T.StringType()),
    ("Residence", T.IntegerType()),
    ("Property", T.StringType()),
    ("Age", T.StringType()),
    ("Installment_plans", T.StringType()),
    ("Housing", T.StringType()),
    ("Existing_credits", T.IntegerType()),
    ("Job", T.StringType()),
    ("Dependents", T.IntegerType()),
    ("Telephone", T.StringType()),
    ("Foreign_worker", T.StringType()),
    ("Risk", T.IntegerType()),
    ("Remarks", T.StringType()),
)
RECORD_COLUMNS = tuple(name for name, _ in RECORD_FIELDS)
INTEGER_RECORD_COLUMNS = tuple(
    name for name, dtype in RECORD_FIELDS if isinstance(dtype, (T.IntegerType, T.LongType))
)

# Columns a landing adds to every record.
LANDING_FIELDS = (
    ("Load_id", T.LongType()),
    ("Load_day", T.StringType()),
    ("Received_at", T.TimestampNTZType()),
    ("Source_file", T.StringType()),
)

APPLICATION_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RECORD_FIELDS + LANDING_FIELDS]
)


def cleansed_schema(source: T.StructType = APPLICATION_SCHEMA) -> T.StructType:
    """Schema of cleansed rows for a given input schema.

    The coded columns go, the amount becomes a 32-bit float in place, and the
    four decoded text columns are appended.
    """
    fields = []
    for f in source.fields:
        if f.name in CODED_COLUMNS:
            continue
        if f.name == "Credit_amount":
            fields.append(T.StructField(f.name, T.FloatType(), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    fields += [T.StructField(n, T.StringType(), True) for n in DECODED_COLUMNS]
    return T.StructType(fields)


CLEANSED_SCHEMA = cleansed_schema()

# The load ledger: one entry per load.
LEDGER_FIELDS = (
    ("loadid", T.LongType()),
    ("loaddate", T.StringType()),
    ("raw_count", T.LongType()),
    ("stage_count", T.LongType()),
    ("final_count", T.LongType()),
)
LEDGER_COLUMNS = tuple(name for name, _ in LEDGER_FIELDS)
LEDGER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LEDGER_FIELDS])
# The ledger as stored, with the day folder each entry was written to.
STORED_LEDGER_SCHEMA = T.StructType(
    LEDGER_SCHEMA.fields + [T.StructField("dt", T.StringType(), True)]
)

"""Fixed schemas shared by readers, writers and table definitions.

One schema is used for writing and for declaring each relation, so the
files and the catalog never disagree about a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Typed transactions as loaded from the landing files.
RAW = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("date", StringType()),
        StructField("category_id", IntegerType()),
        StructField("customer_id", StringType()),
    ]
)
RAW_COLUMNS = RAW.fieldNames()

# Lines of the landing files: one row per line of a listed file.
LANDING_LINES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_number", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

# Raw rows after the strict JSON scan, with line identity and a corrupt flag.
SCANNED = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_number", LongType()),
        *RAW.fields,
        StructField("corrupt", BooleanType()),
    ]
)

# The category dimension as stored.  Declared limits (id unique, name not
# NULL and at most 100 characters, description at most 255) are checked by
# operators.dimension.check_constraints rather than by the storage layer,
# so rows that break them are kept and reported, not rejected.
DIMENSION = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("created_at", TimestampType()),
    ]
)
NAME_MAX_CHARS = 100
DESCRIPTION_MAX_CHARS = 255

# Rows a reseed writes into the dimension.
SEED = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
    ]
)

# Enriched transactions: the join output kept by the job.
ENRICHED = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("date", DateType()),
        StructField("customer_id", StringType()),
        StructField("category_id", IntegerType()),
        StructField("category_name", StringType()),
        StructField("category_description", StringType()),
    ]
)

# The curated daily totals; transaction_date is the partition key on disk.
CURATED = StructType(
    [
        StructField("transaction_date", DateType()),
        StructField("category_id", IntegerType()),
        StructField("category_name", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("transaction_count", LongType()),
    ]
)
CURATED_COLUMNS = CURATED.fieldNames()
CURATED_KEY = ["transaction_date", "category_id", "category_name"]
PARTITION_COLUMN = "transaction_date"

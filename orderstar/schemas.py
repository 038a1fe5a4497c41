"""Column lists, Spark schemas and fixed vocabulary of the order exports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 export columns, in file order.
EXPORT_COLUMNS = [
    "order_id", "client_id", "client_name", "product_id", "product_name",
    "quantity", "unit_price", "order_date", "delivery_date", "status",
    "region", "sales_rep", "operational_data",
]

# The header line every export file starts with.
EXPORT_HEADER = ";".join(EXPORT_COLUMNS)

# Staged rows: the file, the data line within it, then every export column as text.
STAGED_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

# Whole-cell missing-value tokens a CSV reader treats as "no value".
NULL_TOKENS = [
    "", "nan", "NaN", "-nan", "-NaN", "None", "NULL", "null", "NA", "N/A", "n/a",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Names given to dimension members that arrive without one.
CLIENT_PLACEHOLDER = "Client Inconnu"
PRODUCT_PLACEHOLDER = "Produit Inconnu"

# Column width limits of the star schema.
MAX_ID_LEN = 50
MAX_NAME_LEN = 255
MAX_STATUS_LEN = 50
MAX_REGION_LEN = 50
MAX_REP_LEN = 255

# Fact columns the upsert overwrites; the others keep their first value.
MUTABLE_FACT_COLUMNS = ["quantity", "unit_price", "delivery_date", "status", "operational_data"]
IMMUTABLE_FACT_COLUMNS = ["client_key", "product_key", "order_date", "region", "sales_rep"]

FACT_COLUMNS = [
    "order_id", "client_key", "product_key", "quantity", "unit_price", "order_date",
    "delivery_date", "status", "region", "sales_rep", "operational_data",
]

CLIENT_DIM_SCHEMA = T.StructType([
    T.StructField("client_key", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("client_name", T.StringType()),
])
PRODUCT_DIM_SCHEMA = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

# Stored facts keep the operational JSON as a variant, parsed once at load time.
FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("client_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("sales_rep", T.StringType()),
    T.StructField("operational_data", T.VariantType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("execution_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("rows_rejected", T.LongType()),
    # On the row that commits a run: which run folder holds each table and fact month.
    T.StructField("manifest", T.ArrayType(T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]))),
    # Digest of the staged rows the outcome stands for; a file that changed has another one.
    T.StructField("content", T.StringType()),
])

# Columns of a loaded order as reported with business ids in place of keys.
ORDER_OUTPUT_COLUMNS = [
    "order_id", "client_id", "product_id", "quantity", "unit_price", "order_date",
    "delivery_date", "status", "region", "sales_rep", "operational_data",
]

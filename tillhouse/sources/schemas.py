"""Fixed schemas for the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Header row of every workbook and CSV export. Bronze uses the same names in lowercase.
HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

BRONZE = StructType(
    [
        StructField("invoiceno", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoicedate", TimestampNTZType()),
        StructField("unitprice", DoubleType()),
        StructField("customerid", DoubleType()),
        StructField("country", StringType()),
    ]
)

FEED = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *BRONZE,
    ]
)

CORRECTIONS = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        StructField("change_kind", StringType()),
        *BRONZE,
    ]
)

WORKBOOKS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("file_bytes", BinaryType()),
    ]
)

TEXT_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_line", StringType()),
    ]
)

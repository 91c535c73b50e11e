"""Small landed feeds built inside the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import RAW_FIELDS, RAW_SCHEMA

HEADER = ",".join(RAW_FIELDS)

# The worked example: two weekly files with repeated headers, padded ids, a
# short row, a blank line, duplicates and every kind of invalid row. All the
# orders, customers and products are made up for the test.
WEEK1 = "\n".join(
    [
        HEADER,
        "O1,T01,C1,2026-01-01,P1,Laptop,Tech,1,500.00,500.00,Card,30,F,Pune,Completed,4.5",
        'O1,T02,C1,2026-01-01,P2,"Mouse, wireless",Tech,2,25.00,50.00,Card,30,F,Pune,Completed,4',
        "O2,T03,C2,2026-01-02,P1,Laptop,Tech,1,500.00,500.00,Cash,,M,Delhi,Shipped,",
        "O2,T03,C2,2026-01-02,P1,Laptop,Tech,1,500.00,500.00,UPI,41,M,Delhi,Shipped,5",
        'O2,T04,C2,2026-01-02,P2,"Mouse, wireless",Tech,1,25.00,25.00,UPI,41,M,Delhi,Shipped,3',
        'O2,T04,C2,2026-01-02,P2,"Mouse, wireless",Tech,1,25.00,25.00,Cash,41,M,Delhi,Shipped,3',
        "O3,T05,C1,2026-02-31,P1,Laptop,Tech,1,500.00,500.00,Card,abc,F,Mumbai,Cancelled,9.9",
        'O3,T06,C1,2026-01-03,P3,Notebook,Paper,"""3""",10.00,30.00,Card,30,F,Mumbai,Cancelled,',
        " O4 , T07 ,C3,2026-01-03,P3,Notebook,,1,10.00,10.00",
        HEADER,
        ",T08,C4,2026-01-03,P1,Laptop,Tech,1,500.00,500.00,Card,22,M,Goa,Completed,4",
        "O5,T09,C4,03/01/2026,P1,Laptop,Tech,1,500.00,500.00,Card,22,M,Goa,Completed,4",
        "O5,T10,C4,2026-01-03,P1,Laptop,Tech,0,500.00,0.00,Card,22,M,Goa,Completed,4",
        "O5,T11,C4,2026-01-03,P1,Laptop,Tech,2.0,500.00,1000.00,Card,22,M,Goa,Completed,4",
        "O5,T12,C4,2026-01-03,P1,Laptop,Tech,1,-5.00,5.00,Card,22,M,Goa,Completed,4",
        "O5,T01,C4,2026-01-03,P1,Laptop,Tech,2,500.00,999.00,Card,22,M,Goa,Completed,4",
        "",
        "O5,T14,C4,2026-01-03,P3,Notebook,Paper,3000000000,1.00,3000000000.00,Card,22,M,Goa,Completed,4",
    ]
) + "\n"

WEEK2 = "\n".join(
    [
        HEADER,
        "O6,T20,C1,2026-01-05,P1,Laptop,Tech,1,500.00,500.00,Card,30,F,Pune,Completed,5",
        'O6,T21,C1,2026-01-05,P2,"Mouse, wireless",Tech,1,25.00,25.00,Card,30,F,Pune,Completed,4',
        "O7,T22,C2,2026-01-06,P1,Laptop,Tech,1,500.00,500.00,UPI,41,M,Delhi,Returned,2",
        "O8,T01,C2,2026-01-07,P3,Notebook,Paper,2,10.00,20.00,UPI,41,M,Delhi,Pending,",
    ]
) + "\n"


def landed(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    rows = [(path, len(body.encode("utf-8")), body) for path, body in files.items()]
    return spark.createDataFrame(rows, "file_path string, size_bytes long, body string").selectExpr(
        "file_path", "size_bytes", "timestamp'2026-01-10 00:00:00' AS landed_at", "body"
    )


def example_landed(spark: SparkSession) -> DataFrame:
    return landed(spark, {"/raw/2026-W01/transactions.csv": WEEK1, "/raw/2026-W02/transactions.csv": WEEK2})


def feed_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)

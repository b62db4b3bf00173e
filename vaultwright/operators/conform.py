"""Typing of the raw feeds (the operational data store's input).

Each function keeps every row, repeats included, and changes only the columns its feed
delivers as text. Casts are strict: unreadable text raises and fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultwright.functions.casts import (
    date_from_text,
    epoch_millis_to_seconds_ntz,
    int_from_text,
    money_from_text,
    timestamp_from_text,
)


def conform_billing(stg: DataFrame) -> DataFrame:
    """Bills: ``sum`` text to money, ``created_at`` text to a timestamp."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        "billing_period",
        "service",
        "tariff",
        money_from_text(F.col("sum")).alias("sum"),
        timestamp_from_text(F.col("created_at")).alias("created_at"),
    )


def conform_issue(stg: DataFrame) -> DataFrame:
    """Support tickets: text customer numbers to integers, all else as delivered."""
    return stg.select(
        int_from_text(F.col("user_id"), "customer number").alias("user_id"),
        F.col("start_time").cast("timestamp_ntz").alias("start_time"),
        F.col("end_time").cast("timestamp_ntz").alias("end_time"),
        "title",
        "description",
        "service",
    )


def conform_mdm(src: DataFrame) -> DataFrame:
    """Customer master data, copied unchanged into the declared column order."""
    return src.select(
        F.col("user_id").cast("int").alias("user_id"),
        "legal_type",
        "district",
        F.col("registered_at").cast("timestamp_ntz").alias("registered_at"),
        "billing_mode",
        F.col("is_vip").cast("boolean").alias("is_vip"),
    )


def conform_payment(stg: DataFrame) -> DataFrame:
    """Payments: ``pay_date`` text to a date (a time part is dropped)."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        "pay_doc_type",
        F.col("pay_doc_num").cast("long").alias("pay_doc_num"),
        "account",
        "phone",
        "billing_period",
        date_from_text(F.col("pay_date")).alias("pay_date"),
        F.col("sum").cast("decimal(10,2)").alias("sum"),
    )


def conform_traffic(stg: DataFrame) -> DataFrame:
    """Network sessions: epoch milliseconds to the whole-second UTC ``time_stamp``."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        epoch_millis_to_seconds_ntz(F.col("timestamp")).alias("time_stamp"),
        "device_id",
        "device_ip_addr",
        F.col("bytes_sent").cast("long").alias("bytes_sent"),
        F.col("bytes_received").cast("long").alias("bytes_received"),
    )

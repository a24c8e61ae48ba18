"""Declared schemas of the tables the jobs read and write.

Every read names its schema, so no job pays for (or depends on) type
inference, and a file with a drifted type fails loudly instead of silently
changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of one resale, in delivery order.
SALE_FIELDS = [
    T.StructField("month", T.StringType()),
    T.StructField("town", T.StringType()),
    T.StructField("flat_type", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("storey_range", T.StringType()),
    T.StructField("floor_area_sqm", T.DoubleType()),
    T.StructField("flat_model", T.StringType()),
    T.StructField("lease_commence_date", T.IntegerType()),
    T.StructField("remaining_lease", T.StringType()),
    T.StructField("resale_price", T.DoubleType()),
]
SALE_COLUMNS = [f.name for f in SALE_FIELDS]

RESALE_RAW = T.StructType(SALE_FIELDS)

RESALE_FEED = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        *SALE_FIELDS,
    ]
)

RESALE_CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HOTEL_BOOKINGS = T.StructType(
    [
        T.StructField("hotel", T.StringType()),
        T.StructField("is_canceled", T.IntegerType()),
        T.StructField("lead_time", T.IntegerType()),
        T.StructField("arrival_date_year", T.IntegerType()),
        T.StructField("arrival_date_month", T.StringType()),
        T.StructField("arrival_date_day_of_month", T.IntegerType()),
        T.StructField("stays_in_weekend_nights", T.IntegerType()),
        T.StructField("stays_in_week_nights", T.IntegerType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("babies", T.IntegerType()),
        T.StructField("meal", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("market_segment", T.StringType()),
        T.StructField("distribution_channel", T.StringType()),
        T.StructField("reserved_room_type", T.StringType()),
        T.StructField("assigned_room_type", T.StringType()),
        T.StructField("deposit_type", T.StringType()),
        T.StructField("agent", T.LongType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("adr", T.DoubleType()),
        T.StructField("reservation_status", T.StringType()),
    ]
)

METRICS_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at_utc", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Star schema written by the normaliser.
LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("town", T.StringType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("block", T.StringType()),
    ]
)
FLAT = T.StructType(
    [
        T.StructField("flat_id", T.LongType()),
        T.StructField("flat_type", T.StringType()),
        T.StructField("flat_model", T.StringType()),
        T.StructField("storey_range", T.StringType()),
        T.StructField("floor_area_sqm", T.DoubleType()),
    ]
)
LEASE = T.StructType(
    [
        T.StructField("lease_id", T.LongType()),
        T.StructField("lease_commence_date", T.IntegerType()),
        T.StructField("remaining_lease", T.StringType()),
    ]
)
TIME = T.StructType(
    [
        T.StructField("time_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
    ]
)
RESALE = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("flat_id", T.LongType()),
        T.StructField("lease_id", T.LongType()),
        T.StructField("resale_price", T.DoubleType()),
    ]
)

# State kept beside a star by delivery-by-delivery feed merges: the current
# version of each merged record and the fact row holding its sale, the largest
# id built from the history, and the largest id so far.
FEED_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
    ]
)
HISTORY_TOP = T.StructType([T.StructField("history_top", T.LongType())])
FACT_TOP = T.StructType([T.StructField("fact_top", T.LongType())])
# Notes on ids that removed fact rows left free or new sales took; the last turn counts.
FREE_IDS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("free", T.BooleanType()),
    ]
)

STAR_SCHEMAS = {
    "resale": RESALE,
    "location": LOCATION,
    "flat": FLAT,
    "lease": LEASE,
    "time": TIME,
}

# Cleaned feature table, as preparation writes it and training reads it back.
CLEAN_FIELDS = [
    T.StructField("town", T.StringType()),
    T.StructField("flat_type", T.StringType()),
    T.StructField("flat_model", T.StringType()),
    T.StructField("floor_area_sqm", T.DoubleType()),
    T.StructField("lease_commence_date", T.IntegerType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("remaining_lease_months", T.IntegerType()),
    T.StructField("flat_age", T.IntegerType()),
    T.StructField("storey_avg", T.DoubleType()),
    T.StructField("resale_price", T.DoubleType()),
]
CLEAN = T.StructType(CLEAN_FIELDS)
CLEAN_COLUMNS = [f.name for f in CLEAN_FIELDS]

TABLES = {
    "resale_raw": RESALE_RAW,
    "resale_feed": RESALE_FEED,
    "resale_csv_lines": RESALE_CSV_LINES,
    "hotel_bookings": HOTEL_BOOKINGS,
    "metrics_log": METRICS_LOG,
}

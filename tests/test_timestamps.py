from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hushflow.functions.timestamps import (
    epoch_seconds_to_timestamp,
    iso_utc_text,
    with_iso_timestamp,
)

UTC = timezone.utc

ISO_CASES = [
    ("2025-01-01T14:23:05Z", datetime(2025, 1, 1, 14, 23, 5, tzinfo=UTC)),
    ("2025-01-01T14:23:05+00:00", datetime(2025, 1, 1, 14, 23, 5, tzinfo=UTC)),
    ("2025-01-01T14:23:05", datetime(2025, 1, 1, 14, 23, 5, tzinfo=UTC)),
    ("2025-01-01T14:23:05+05:30", datetime(2025, 1, 1, 8, 53, 5, tzinfo=UTC)),
    ("2025-01-01T14:23:05.123456-0800", datetime(2025, 1, 1, 22, 23, 5, 123456, tzinfo=UTC)),
    ("2025-01-01 14:23:05.4Z", datetime(2025, 1, 1, 14, 23, 5, 400000, tzinfo=UTC)),
    ("2025-01-01", datetime(2025, 1, 1, tzinfo=UTC)),
    ("2025-01-01T14:23Z", datetime(2025, 1, 1, 14, 23, tzinfo=UTC)),
    ("20250101T142305Z", datetime(2025, 1, 1, 14, 23, 5, tzinfo=UTC)),
    ("2024-02-29T00:00:00Z", datetime(2024, 2, 29, tzinfo=UTC)),
    ("2025", None),
    ("14:23:05", None),
    ("2025-02-30", None),
    ("2025-1-1T14:23:05Z", None),
    ("2025-W01-3", None),
    ("2025-001", None),
    ("1704116585", None),
    ("0000-01-01", None),
    ("2025-01-01T24:00:00", None),
    ("2025-01-01T14:23:60", None),
    ("yesterday", None),
    ("", None),
]


@pytest.mark.parametrize("text,expected", ISO_CASES)
def test_iso_text(spark, text, expected):
    df = with_iso_timestamp(spark.createDataFrame([(text,)], "s string"), "s", "t")
    got = df.first().t
    assert (got.replace(tzinfo=UTC) if got else None) == expected


def test_epoch_seconds_round_half_even_to_micros(spark):
    values = [1704116585.0, 1704116585.4, -0.5, 1.0000005, 253402300800.0,
              1704116585000.0, -62135596800.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [iso_utc_text(epoch_seconds_to_timestamp(F.col("x"))).alias("t") for _ in (0,)]
    rows = [r.t for r in df.select(got).collect()]
    assert rows == [
        "2024-01-01T13:43:05+00:00",
        "2024-01-01T13:43:05.400000+00:00",
        "1969-12-31T23:59:59.500000+00:00",
        "1970-01-01T00:00:01.000001+00:00",
        None,
        None,
        "0001-01-01T00:00:00+00:00",
        "1970-01-01T00:00:00+00:00",
    ]


def test_iso_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = with_iso_timestamp(spark.createDataFrame([("2025-01-01T14:23:05Z",)], "s string"),
                                "s", "t")
        assert df.select(iso_utc_text(F.col("t")).alias("x")).first().x == \
            "2025-01-01T14:23:05+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

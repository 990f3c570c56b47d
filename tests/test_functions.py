"""Edge case tests for column functions."""

from datetime import date, datetime, timezone
from math import inf, nan, nextafter

import pytest
from pyspark.sql import functions as F

from tailgauge.functions import clock, text
from tailgauge.functions.buckets import doubling_bucket, signed_bucket
from tailgauge.functions.measures import nearest_rank
from tests.support import after, collect_tuples


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    results = collect_tuples(input_df.select(column_fn(F.col("value")).alias("result")))
    assert {case: result for case, (result,) in zip(cases, results)} == cases


def test_finite_number_parses_only_finite_decimal_strings(spark):
    valid = {"12.5": 12.5, "-3": -3.0, "1.5E3": 1500.0, " 7 ": 7.0, ".5": 0.5}
    invalid = ["", "n/a", "NaN", "Infinity", "1e999", "1.5d", "0x1p3", "0,5", None]

    assert_maps(spark, text.finite_number, "string", valid | dict.fromkeys(invalid))


def test_whole_number_parses_only_32_bit_integers(spark):
    valid = {"200": 200, "200.0": 200, "2e2": 200, "-1": -1, "2147483647": 2**31 - 1}
    invalid = ["200.5", "2147483648", "NaN", "Infinity", "true", "2f"]

    assert_maps(spark, text.whole_number, "string", valid | dict.fromkeys(invalid))


def test_iso_instant_requires_time_zone(spark):
    valid = {
        "2025-02-03T00:00:00Z": after(),
        "2025-02-03T05:30:00+05:30": after(),
        "2025-02-02T16:00:00-0800": after(),
        "2025-02-03T01:00:00+01": after(),
        "2025-02-03T01:07+01:00": after(minutes=7),
        "2025-02-03T00:00:00.123456789Z": after(microseconds=123456),
    }
    invalid = [
        "2025-02-03T00:00:00",
        "2025-02-03",
        "2025-02-30T00:00:00Z",
        "now",
        "1738540800",
    ]

    assert_maps(spark, text.iso_instant, "string", valid | dict.fromkeys(invalid))


def test_route_of_normalizes_ids_case_query_strings_and_slashes(spark):
    routes = {
        "/V1//Users/42/?page=2": "/v1/users/{id}",
        "/1/2/3": "/{id}/{id}/{id}",
        "/x/0A1B2C3D-0000-4000-8000-00000000000F#a?b": "/x/{id}",
        "/42\n": "/42\n",
        "/ 42/É/v2": "/ 42/É/v2",
        "x": "/x",
        "//": "/",
        "": "/",
        None: None,
    }

    assert_maps(spark, text.route_of, "string", routes)


def test_doubling_buckets_change_exactly_at_powers_of_two(spark):
    edges = {2.0**power: power + 1 for power in range(1024)}
    just_below = {nextafter(edge, 0): bucket - 1 for edge, bucket in edges.items()}

    assert_maps(
        spark,
        doubling_bucket,
        "double",
        edges | just_below | {5e-324: 0, 1.7e308: 1024},
    )


def test_nearest_rank_avoids_floating_point_error(spark):
    ranks = {100: 7, 101: 8, 10**15: 7 * 10**13}

    assert_maps(spark, lambda count: nearest_rank(count, 0.07), "long", ranks)
    with pytest.raises(ValueError):
        nearest_rank(F.lit(1), 0)


def test_utc_day_handles_midnight_and_pre_epoch_timestamps(spark):
    days = {
        after(microseconds=-1): date(2025, 2, 2),
        after(): date(2025, 2, 3),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc): date(1969, 12, 31),
    }

    assert_maps(spark, clock.utc_day, "timestamp", days)


@pytest.mark.parametrize(
    "hours", [[], [None], [-1], [3, 4, 5, 40, None], range(-45, 45, 3)]
)
def test_in_time_buckets_selects_only_requested_buckets(spark, hours):
    epoch_seconds = F.when(F.col("id") < 100, F.col("id") * 1800)
    input_df = spark.range(-100, 102).select(
        F.timestamp_seconds(epoch_seconds).alias("timestamp")
    )

    filtered_df = input_df.filter(clock.in_time_buckets("timestamp", hours, clock.HOUR))

    counts_df = filtered_df.groupBy(
        clock.time_bucket_index("timestamp", clock.HOUR).alias("hour")
    ).count()
    assert dict(collect_tuples(counts_df)) == dict.fromkeys(hours, 2)


def test_signed_bucket_preserves_sort_order_of_doubles(spark):
    values = [-inf, -1e200, -3600.0, -1.0, -1e-6, 0.0, 1e-6, 1.0, 1.02, 1e200, inf, nan]
    input_df = spark.createDataFrame([(value,) for value in values], "value double")

    *buckets, nan_bucket = collect_tuples(
        input_df.select(signed_bucket("value").alias("bucket"))
    )

    assert buckets == sorted(set(buckets)) and nan_bucket == buckets[-1]

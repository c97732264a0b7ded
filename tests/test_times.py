from datetime import date

from tests.support.comparing import rows_of
from tests.support.records import create_df
from wardbeat.functions import times

TIME_PARSING_CASES = {
    "0": 0,
    "0001": 1,
    "9999999999999": 9_999_999_999_999,
    "2024-02-29 23:59:59": 1_709_251_199_000,
    "2024-03-10 02:30:00": 1_710_037_800_000,
    "1969-12-31 23:59:59": -1_000,
    "0001-01-01 00:00:00": -62_135_596_800_000,
    **dict.fromkeys(["", " 1", "1 ", "1\n", "+1", "-1", "1.0", "١٢٣", "1" * 14, None]),
    **dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01 23:59:60",
            "0000-01-01 00:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-3-1 0:00:00",
            "2024-03-01T00:00:00",
            "2024-03-01 00:00:00.5",
            "2024-03-01 00:00:00\n",
        ]
    ),
}


def test_parses_only_epoch_millis_and_datetime_formats(spark):
    df = create_df(spark, [(text,) for text in TIME_PARSING_CASES], "text string")
    assert (
        dict(rows_of(df.select("text", times.parse_time_ms("text"))))
        == TIME_PARSING_CASES
    )


def test_windows_days_and_timestamps_are_aligned_before_and_after_epoch(spark):
    df = create_df(spark, [(-1_000,), (0,), (1_710_037_805_000,)], "ms bigint")
    formatted = times.format_stamp("ms")
    result_df = df.select(
        times.window_start("ms", 10_000),
        times.utc_day("ms"),
        formatted,
        times.parse_stamp_ms(formatted),
    )
    assert rows_of(result_df) == [
        (-10_000, date(1969, 12, 31), "1969-12-31_23-59-59", -1_000),
        (0, date(1970, 1, 1), "1970-01-01_00-00-00", 0),
        (
            1_710_037_800_000,
            date(2024, 3, 10),
            "2024-03-10_02-30-05",
            1_710_037_805_000,
        ),
    ]

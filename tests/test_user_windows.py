from tests.support.comparing import assert_same_rows
from tests.support.records import create_df
from wardbeat.operators.user_windows import (
    SHAPE_SCHEMA,
    apply_to_windows,
    shape_features,
)


def test_user_function_receives_complete_sorted_windows_and_returns_any_number_of_rows(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [("P1", 9 - i, float(i), "abcdefghij"[9 - i]) for i in range(10)]
    rows += [
        ("P1", -1, 2.0, "y"),
        ("P1", -1, 1.0, "x"),
        ("P2", 5, 0.0, "lone"),
        (None, 5, 0.0, "nobody"),
    ]

    def concat_leads_forward_and_reversed(window):
        leads = "".join(window.readings["lead"])
        if len(window.readings["event_ms"]) > 1:
            return [
                (window.key, window.start_ms, leads),
                (window.key, window.end_ms, leads[::-1]),
            ]
        return None

    df = create_df(
        session,
        rows,
        "patient_id string, event_ms bigint, ecg_signal float, lead string",
    )
    result_df = apply_to_windows(
        df,
        "patient_id",
        100,
        concat_leads_forward_and_reversed,
        "who string, at bigint, leads string",
        ["lead"],
    )
    assert_same_rows(
        result_df,
        [
            ("P1", 0, "abcdefghij"),
            ("P1", 100, "jihgfedcba"),
            ("P1", -100, "xy"),
            ("P1", 0, "yx"),
        ],
    )


def test_duplicates_are_passed_to_user_function_as_counts(spark):
    signal_expr = "float(if(id < 3, id + 1, 0.5)) AS ecg_signal"
    df = spark.range(300_000).selectExpr(
        "'m1' AS monitor_id", "least(id, 3) AS event_ms", signal_expr
    )

    def count_readings(window):
        yield len(window.distinct["ecg_signal"]), len(window.readings["ecg_signal"])

    counts_df = apply_to_windows(
        df, "monitor_id", 10, count_readings, "different int, with_repeats int"
    )
    assert_same_rows(counts_df, [(4, 300_000)])
    features_df = apply_to_windows(df, "monitor_id", 10, shape_features, SHAPE_SCHEMA)
    assert_same_rows(features_df, [("m1", 0, 10, 300_000, 0.5, 4.5, 2.5, 1)])

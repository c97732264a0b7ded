"""Archive bucket inventory, and consistency checks across object names, checksums, tags and contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    md5,
    octet_length,
    struct,
    unix_micros,
    when,
)

from wardbeat.functions import object_names as names
from wardbeat.functions.columns import evaluate_once
from wardbeat.functions.times import DAY_MS, SECOND_MS, window_start
from wardbeat.operators.parquet_objects import (
    is_broken,
    is_reading,
    pack_objects,
    unpack_objects,
)
from wardbeat.operators.readings import with_event_time
from wardbeat.operators.sequences import with_preceding_max
from wardbeat.settings import ARCHIVE_WINDOW_MS
from wardbeat.storage import materialize


def with_parsed_object_name(df: DataFrame) -> DataFrame:
    """Add `claim`: the key and window parsed from object_name, or null if the name can't be parsed."""
    return evaluate_once(df, "claim", names.parse_object_window())


def manifest(objects: DataFrame) -> DataFrame:
    """List each object's type, layout, key, window, size, computed checksum line and whether its tags match its name."""
    parsed_name = col("claim")
    data_type = when(names.is_data_object(), names.SIGNAL_TAG).when(
        names.is_sidecar(), names.CHECKSUM_TAG
    )
    expected_tags = names.object_tags(
        parsed_name["key"], parsed_name["stamp"], data_type
    )
    return with_parsed_object_name(objects).select(
        "object_name",
        coalesce(data_type, lit("other")).alias("data_type"),
        names.infer_layout().alias("layout"),
        parsed_name["key"].alias("object_key"),
        parsed_name["end_ms"].alias("window_end_ms"),
        octet_length("object_bytes").cast("bigint").alias("size_bytes"),
        names.checksum_line(md5("object_bytes"), "object_name").alias("md5_line"),
        (parsed_name.isNotNull() & col("tags").eqNullSafe(expected_tags)).alias(
            "tags_ok"
        ),
    )


def data_name(misplaced: bool = True) -> Column:
    """Return a data object's own name, or the name of the object a sidecar refers to; null for other objects.

    If `misplaced` is false, folders named `tmp` get no special handling.
    """
    target_name = (
        names.resolve_data_object_name()
        if misplaced
        else names.adjacent_data_object_name()
    )
    return when(names.is_data_object(), col("object_name")).when(
        names.is_sidecar(), target_name
    )


def latest_sidecar() -> Column:
    """Return an aggregate that selects the latest sidecar with its `digest`, or null if the group has none."""
    sidecar = struct(
        -unix_micros("modified_ts"),
        "object_name",
        names.sidecar_digest().alias("digest"),
    )
    return F.min(when(names.is_sidecar(), sidecar))


def verify_checksums(objects: DataFrame, misplaced: bool = True) -> DataFrame:
    """Compare each data object with its latest sidecar. The bucket is read once, and only digests are shuffled."""
    checksums = (
        objects.withColumn("data_name", data_name(misplaced))
        .dropna(subset="data_name")
        .withColumn("md5", when(names.is_data_object(), md5("object_bytes")))
        .groupBy("data_name")
        .agg(latest_sidecar().alias("sidecar"), F.max("md5").alias("actual_md5"))
        .withColumnRenamed("data_name", "object_name")
    )
    expected = col("sidecar.digest")
    status = names.checksum_status(
        expected, col("actual_md5"), col("sidecar").isNotNull()
    )
    return checksums.select(
        "object_name",
        status.alias("status"),
        expected.alias("expected_md5"),
        "actual_md5",
    )


def inspect_files(objects: DataFrame) -> DataFrame:
    """Report each data object's row count, signal range, MD5, adjacent sidecar and checksum status."""
    stats = unpack_objects(objects).groupBy("object_name")
    stats = stats.agg(
        count_if(is_reading()).alias("row_count"),
        F.min("ecg_signal").alias("min_signal"),
        F.max("ecg_signal").alias("max_signal"),
    )
    sidecars = objects.where(names.is_sidecar()).select(
        names.adjacent_data_object_name().alias("object_name"),
        col("object_bytes").cast("string").alias("sidecar_text"),
    )
    report = verify_checksums(objects, misplaced=False).withColumnRenamed(
        "actual_md5", "md5"
    )
    report = report.join(stats, "object_name", "left").join(
        sidecars, "object_name", "left"
    )
    return report.select(*stats.columns, "md5", "sidecar_text", "status")


def missing_sidecars(objects: DataFrame) -> DataFrame:
    """Build a sidecar for each data object that has no adjacent one.

    A misplaced sidecar is 'restored' unchanged, even if its checksum doesn't match, so that corruption stays
    detectable. Otherwise a new one is 'created'.
    """
    expected = objects.where(names.is_data_object()).select(
        "object_name",
        names.sidecar_name().alias("sidecar_name"),
        names.misplaced_sidecar_name().alias("misplaced_name"),
        names.sidecar_bytes(md5("object_bytes"), "object_name").alias("fresh"),
    )
    sidecars = objects.where(names.is_sidecar())
    misplaced = sidecars.select(
        col("object_name").alias("misplaced_name"), col("object_bytes").alias("found")
    )
    return (
        expected.join(
            sidecars.select(col("object_name").alias("sidecar_name")),
            "sidecar_name",
            "left_anti",
        )
        .join(
            misplaced.where(col("misplaced_name").contains("tmp/")),
            "misplaced_name",
            "left",
        )
        .select(
            "object_name",
            "sidecar_name",
            when(col("found").isNull(), "created")
            .otherwise("restored")
            .alias("action"),
            coalesce("found", "fresh").alias("sidecar_bytes"),
        )
    )


def as_sidecar_objects(sidecars: DataFrame) -> DataFrame:
    """Convert `missing_sidecars` output to tagged bucket objects. In the flat layout, the key is not a patient ID."""
    patient_id = when(names.is_in_patient_folder(), col("claim.key"))
    return with_parsed_object_name(sidecars).select(
        col("sidecar_name").alias("object_name"),
        current_timestamp().alias("modified_ts"),
        col("sidecar_bytes").alias("object_bytes"),
        names.object_tags(patient_id, "claim.stamp", names.CHECKSUM_TAG).alias("tags"),
    )


def as_patient_objects(readings: DataFrame) -> DataFrame:
    """Serialize readings into one tagged data object and sidecar per object_key (the patient ID) and window_end."""

    def build_object(name: Column, content: Column, data_type: str) -> Column:
        return struct(
            name.alias("object_name"),
            current_timestamp().alias("modified_ts"),
            content.alias("object_bytes"),
            names.object_tags("object_key", "window_end", data_type).alias("tags"),
        )

    name = names.nested_name("object_key", "window_end")
    content = col("object_bytes")
    data = build_object(name, content, names.SIGNAL_TAG)
    sidecar = build_object(
        names.sidecar_name(name),
        names.sidecar_bytes(md5(content), name),
        names.CHECKSUM_TAG,
    )
    return pack_objects(readings, "window_end", "object_key").select(
        inline(array(data, sidecar))
    )


def audit_contents(objects: DataFrame) -> DataFrame:
    """Check that each data object is readable, and count readings with a bad time, a wrong key or outside its minute."""
    # Pre-aggregate by key and second so that object names are parsed once per group rather than once per reading.
    row_key = when(names.is_in_patient_folder(), col("patient_id")).otherwise(
        col("monitor_id")
    )
    second = window_start("event_ms", SECOND_MS).alias("second_ms")
    unpacked = with_event_time(unpack_objects(objects), "timestamp")
    counts = with_parsed_object_name(
        unpacked.groupBy(
            "object_name", "content", row_key.alias("own_key"), second
        ).count()
    )

    parsed_name = col("claim")
    time = col("second_ms")

    def count_readings(condition: Column, needs_valid_name: bool = False) -> Column:
        is_auditable = (
            ~is_broken() & parsed_name.isNotNull() if needs_valid_name else ~is_broken()
        )
        return F.sum(
            when(
                is_auditable, when(is_reading() & condition, col("count")).otherwise(0)
            )
        )

    is_outside_window = (time < parsed_name["end_ms"] - ARCHIVE_WINDOW_MS) | (
        time >= parsed_name["end_ms"]
    )
    return counts.groupBy("object_name").agg(
        bool_and(~is_broken()).alias("readable"),
        count_readings(lit(True)).alias("row_count"),
        count_readings(time.isNull()).alias("bad_time_rows"),
        count_readings(
            ~col("own_key").eqNullSafe(parsed_name["key"]), needs_valid_name=True
        ).alias("foreign_rows"),
        count_readings(is_outside_window, needs_valid_name=True).alias(
            "outside_minute_rows"
        ),
    )


def missing_windows(objects: DataFrame) -> DataFrame:
    """Detect possible failed uploads from object names alone. Each `finding` spans first_end_ms to last_end_ms:

    - 'hole': a gap of any number of `windows` between two files with the same key. It may be a pause in
      monitoring, unless `orphaned_sidecars` shows that files once existed in that range.
    - 'lost_file': the `object_name` of a missing file that has a sidecar, whether or not it falls within a gap.
    """
    series = ["layout", "object_key"]
    end = col("end_ms")
    window = ARCHIVE_WINDOW_MS
    files = objects.groupBy(data_name().alias("name")).agg(
        bool_or(names.is_data_object()).alias("exists")
    )
    files = with_parsed_object_name(
        files.dropna().withColumnRenamed("name", "object_name")
    )
    window_columns = (
        names.infer_layout().alias("layout"),
        col("claim.key").alias("object_key"),
        "claim.end_ms",
    )
    files = materialize(files.select("object_name", "exists", *window_columns))

    windows = (
        files.dropna().groupBy(*series, end).agg(bool_or("exists").alias("exists"))
    )
    stored_end = when(col("exists"), end)
    gap_size = (
        call_function("div", F.max(stored_end) - col("after_ms"), lit(window)) - 1
    )
    gaps = (
        with_preceding_max(windows, series, "end_ms", DAY_MS, stored_end, "after_ms")
        .groupBy(*series, "after_ms")
        .agg(
            gap_size.alias("windows"),
            count_if(~col("exists")).alias("orphaned_sidecars"),
        )
        .where(col("windows") > 0)
        .select(
            lit("hole").alias("finding"),
            *series,
            (col("after_ms") + window).alias("first_end_ms"),
            (col("after_ms") + window * col("windows")).alias("last_end_ms"),
            "windows",
            "orphaned_sidecars",
            lit(None).alias("object_name"),
        )
    )
    missing_files = files.where(~col("exists"))
    return gaps.union(
        missing_files.select(
            lit("lost_file"), *series, end, end, lit(1), lit(1), "object_name"
        )
    )

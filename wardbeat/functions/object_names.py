"""Naming conventions, checksum sidecars and tags for archived objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from wardbeat.functions.columns import ColumnOrName, as_column
from wardbeat.functions.times import STAMP_PATTERN, parse_stamp_ms

DATA_SUFFIX = ".parquet"
SIDECAR_SUFFIX = ".md5"

# Values of the data_type tag.
SIGNAL_TAG = "ecg_signal"
CHECKSUM_TAG = "ecg_checksum"

_REGULAR_FILE_NAME = rf"(?s)\A(.+)_({STAMP_PATTERN})\.parquet(?:\.md5)?\z"

_PATH_SAFE_KEY = r"\A[A-Za-z0-9_-]{1,100}\z"


def to_path_safe_key(key: ColumnOrName) -> Column:
    """Return the key if it is path-safe on any store, otherwise a digest that cannot collide with a safe key."""
    key = as_column(key)
    return when(key.rlike(_PATH_SAFE_KEY), key).otherwise(
        concat(lit("sha256."), sha2(key, 256))
    )


def flat_name(key: ColumnOrName, stamp: ColumnOrName) -> Column:
    """Build an object name for the per-monitor archive: `<key>_<end>.parquet`."""
    return concat(key, lit("_"), stamp, lit(DATA_SUFFIX))


def nested_name(key: ColumnOrName, stamp: ColumnOrName) -> Column:
    """Build an object name for the per-patient archive: `<key>/<key>_<end>.parquet`."""
    return concat(key, lit("/"), flat_name(key, stamp))


def is_data_object(object_name: ColumnOrName = "object_name") -> Column:
    """Check whether the name refers to a Parquet file of readings."""
    return as_column(object_name).endswith(DATA_SUFFIX)


def is_sidecar(object_name: ColumnOrName = "object_name") -> Column:
    """Check whether the name refers to a checksum sidecar."""
    return as_column(object_name).endswith(DATA_SUFFIX + SIDECAR_SUFFIX)


def is_in_patient_folder(object_name: ColumnOrName = "object_name") -> Column:
    """Check whether the object is in a patient folder."""
    return as_column(object_name).contains("/")


def infer_layout(object_name: ColumnOrName = "object_name") -> Column:
    """Infer the archive layout, 'patient' or 'monitor', from the object name."""
    return when(is_in_patient_folder(object_name), "patient").otherwise("monitor")


def file_name(object_name: ColumnOrName = "object_name") -> Column:
    """Return the object's base name, without the folder prefix."""
    return substring_index(object_name, "/", -1)


def parse_object_window(object_name: ColumnOrName = "object_name") -> Column:
    """Parse key, stamp and end_ms from a data object or sidecar name; null if the name is malformed."""
    key, stamp = (
        regexp_extract(file_name(object_name), _REGULAR_FILE_NAME, group)
        for group in (1, 2)
    )
    end_ms = parse_stamp_ms(stamp)
    return when(
        end_ms.isNotNull(),
        struct(key.alias("key"), stamp.alias("stamp"), end_ms.alias("end_ms")),
    )


def sidecar_name(object_name: ColumnOrName = "object_name") -> Column:
    """Return the expected sidecar name for a data object."""
    return concat(object_name, lit(SIDECAR_SUFFIX))


def misplaced_sidecar_name(object_name: ColumnOrName = "object_name") -> Column:
    """Return the sidecar name used by faulty uploaders, in a `tmp` folder next to the data object."""
    prefix = left(object_name, length(object_name) - length(file_name(object_name)))
    return concat(prefix, lit("tmp/"), sidecar_name(file_name(object_name)))


def adjacent_data_object_name(object_name: ColumnOrName = "object_name") -> Column:
    """Strip the sidecar suffix to get the name of the data object in the same folder."""
    return left(object_name, length(object_name) - len(SIDECAR_SUFFIX))


def resolve_data_object_name(object_name: ColumnOrName = "object_name") -> Column:
    """Return the name of a sidecar's data object, even if the sidecar is misplaced in `tmp`."""
    return adjacent_data_object_name(
        regexp_replace(object_name, r"(\A|/)tmp/([^/]*)\z", "$1$2")
    )


def checksum_line(digest: ColumnOrName, object_name: ColumnOrName) -> Column:
    """Format a line of `md5sum` output: the digest, two spaces and the file name."""
    return concat(digest, lit("  "), file_name(object_name))


def sidecar_bytes(digest: ColumnOrName, object_name: ColumnOrName) -> Column:
    """Build a sidecar's binary content: the checksum line followed by a newline."""
    return concat(checksum_line(digest, object_name), lit("\n")).cast("binary")


def sidecar_digest(content: ColumnOrName = "object_bytes") -> Column:
    """Extract a sidecar's leading MD5 digest in lowercase; null if it is malformed."""
    digest = substring(content, 1, 32).cast("string")
    return when(digest.rlike(r"\A[0-9a-fA-F]{32}\z"), lower(digest))


def checksum_status(
    expected_md5: Column, actual_md5: Column, is_listed: Column
) -> Column:
    """Return MISSING if the file is absent, NEW if it has no checksum entry, otherwise OK or CHANGED."""
    return (
        when(actual_md5.isNull(), "MISSING")
        .when(~is_listed, "NEW")
        .when(expected_md5 == actual_md5, "OK")
        .otherwise("CHANGED")
    )


def object_tags(
    patient_id: ColumnOrName, stamp: ColumnOrName, data_type: str | Column
) -> Column:
    """Build the struct of tags for an object in the bucket."""
    return struct(
        as_column(patient_id).alias("patient_id"),
        as_column(stamp).alias("timestamp_text"),
        lit(data_type).alias("data_type"),
    )

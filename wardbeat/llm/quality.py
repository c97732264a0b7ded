"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule has a predefined sequence of `LEVELS` cutoffs from loose to tight, so a higher level rejects everything a
lower one does. Levels are certified on labelled documents that were not used to design the rules
(Angelopoulos et al., "Learn then Test", 2021): an exact binomial test must show that a level rejects at most the
allowed fraction of its stratum's good documents. Fixed-sequence testing across levels and a Bonferroni correction
across strata make the guarantee hold simultaneously for all certified levels in all strata. Each stratum uses the
certified level that classifies its labelled documents most accurately.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from wardbeat.llm.arrays import (
    WordIndex,
    binary_array,
    index_words,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    struct_array,
)
from wardbeat.llm.tasks import (
    map_text_blocks,
    unique_column_name,
    sanitize_text,
    with_fields,
)
from wardbeat.operators.joins import lookup_join
from wardbeat.storage import materialize

LEVELS = 64
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNTS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_upper_words n_stutters n_lines".split()


class QualityRule(NamedTuple):
    """Rejects a document if `count / per` violates a cutoff, which moves from `loose` to `tight` as the level rises."""

    name: str
    count: str
    per: str
    loose: float
    tight: float

    def cutoff(self, level: int) -> float:
        """Return the cutoff for a level from 1 to `LEVELS`. Cutoffs are geometrically spaced."""
        return self.loose * (self.tight / self.loose) ** ((level - 1) / (LEVELS - 1))

    def first_level(self) -> Column:
        """Return the lowest level at which this rule rejects a document, or `LEVELS + 1` if it never does."""
        progress = log(try_divide(self.count, self.per) / self.loose) / math.log(
            self.tight / self.loose
        )
        level = least(floor(progress * (LEVELS - 1)) + 2, lit(LEVELS + 1))
        return greatest(level, lit(1)).cast("int")


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 3.0, 0.03),
    QualityRule("repeated lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("repeated passages", "n_repeat_words", "n_words", 0.6, 0.15),
    QualityRule("stuttering", "n_stutters", "n_words", 0.8, 0.08),
    QualityRule("shouting", "n_upper_words", "n_words", 0.95, 0.2),
    QualityRule("long words", "word_chars", "n_words", 30.0, 8.0),
    QualityRule("short words", "word_chars", "n_words", 1.2, 3.5),
)


def _repeated_word_mask(words: WordIndex) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text. N-grams are compared exactly."""
    counts = np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ngrams = np.empty((len(starts), 1 + REPEAT_WINDOW), np.int32)
    ngrams[:, 0] = np.arange(len(counts)).repeat(counts)
    for offset in range(REPEAT_WINDOW):
        ngrams[:, 1 + offset] = words.codes[starts + offset]
    codes = (
        binary_array(ngrams, ngrams.shape[1] * np.arange(len(starts) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct = np.unique(
        rows << 32
        | lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct >> 32, minlength=len(texts)
    )


def _compute_quality_metrics(texts: pa.Array) -> pa.Array:
    words = index_words(texts)
    n_lines, n_distinct_lines = _line_counts(texts)
    repeats_previous = (
        np.diff(offsets_to_row_indices(words.bounds) << 32 | words.codes, prepend=-1)
        == 0
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return reduce_rows(
            vocab_values.cast(pa.int64()).to_numpy()[words.codes], words.bounds
        )

    return struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_per_text(pc.utf8_length(words.vocabulary)),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=reduce_rows(_repeated_word_mask(words), words.bounds),
        n_upper_words=sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        n_stutters=reduce_rows(repeats_previous, words.bounds),
        n_lines=n_lines,
    )


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed from each row's full `text`. Requires no shuffle.

    n_words: words delimited by ASCII whitespace. word_chars: their code points. n_symbols: characters in `#*$%&|<>`.
    n_lines: non-blank lines. n_dup_lines: those duplicating an earlier line. n_repeat_words: words in a repeated
    8-gram. n_upper_words: uppercase words. n_stutters: words equal to the previous word. text_hash: deduplication
    key. base_failed: the text is too short or too repetitive to evaluate further.

    A null or empty text has zero counts and fails. All rows, including duplicates, and all columns are preserved;
    columns named like the new ones are overwritten.
    """
    metrics = with_fields(
        docs,
        map_text_blocks(
            _compute_quality_metrics, ", ".join(f"{name} bigint" for name in COUNTS)
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return metrics.withColumns(
        {"text_hash": xxhash64(sanitize_text()), "base_failed": failed}
    )


def allowed_rejections(n_good: int, risk: float, error: float) -> int:
    """Return the most rejections out of `n_good` that rule out a rate above `risk` at significance `error`, or -1."""
    # The binomial median is within one of the mean, so the search can stop at the mean.
    k = np.arange(int(n_good * risk))
    log_ratios = np.log((n_good - k) / (k + 1) * risk / (1 - risk))
    log_pmf = n_good * np.log1p(-risk) + np.cumulative_sum(
        log_ratios, include_initial=True
    )
    return int(np.count_nonzero(np.logaddexp.accumulate(log_pmf) <= np.log(error))) - 1


class Cutoffs(NamedTuple):
    """Calibrated cutoffs. `table` has one row per stratum with its level and label counts. Level 0 rejects nothing.

    Strata with too few good labels to certify any level are `pooled`; their guarantee covers only the pool as a whole.
    """

    stratum: str
    rules: Sequence[QualityRule]
    table: DataFrame


def _stratum_key(stratum: str) -> Column:
    """Encode the stratum column as a non-null string join key."""
    return to_json(array(stratum))


def _first_rejection(rules: Sequence[QualityRule]) -> Column:
    """Return a struct of the lowest `level` at which a document is rejected and the `rule` that rejects it."""
    return array_min(
        array(
            [
                struct(r.first_level().alias("level"), lit(r.name).alias("rule"))
                for r in rules
            ]
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str,
    risk: float = 0.05,
    error: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> Cutoffs:
    """Select each stratum's level using all of `labels` (doc_id, quality), where 1 is good and 0 is bad.

    With probability `1 - error`, no stratum loses more than `risk` of its good documents that pass the base rules.
    Duplicate texts count as one trial. Null labels and null ids are ignored, while null is a valid stratum. Ties are
    broken in favour of the highest level.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError(
            "the risk must lie between 0 and 1, and the error between 0 and one half"
        )
    scored = metrics.where(~col("base_failed")).select(
        "doc_id",
        "text_hash",
        _stratum_key(stratum).alias("stratum"),
        _first_rejection(rules)["level"].alias("level"),
    )
    valid_labels = (
        labels.select("doc_id", (col("quality") > 0).alias("good")).dropna().distinct()
    )
    trials = scored.distinct().join(valid_labels, "doc_id").drop("doc_id").distinct()
    label_counts = count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    histogram = materialize(trials.groupBy("stratum", "level").agg(*label_counts))

    sizes = histogram.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    stratum_error = error / max(sizes.count(), 1)
    is_pooled = col("n_good") < math.log(stratum_error) / math.log1p(-risk)
    group = when(is_pooled, "").otherwise(col("stratum"))
    groups = sizes.select("stratum", is_pooled.alias("pooled"), group.alias("group"))

    @arrow_udf("bigint")
    def max_rejections(sizes: pa.Array) -> pa.Array:
        distinct, inverse = np.unique(sizes, return_inverse=True)
        return pa.array(
            [allowed_rejections(size, risk, stratum_error) for size in distinct],
            pa.int64(),
        ).take(inverse)

    levels = (
        groups.select("group")
        .distinct()
        .withColumn("level", explode(sequence(lit(0), lit(LEVELS))))
    )
    counts = (
        histogram.join(groups, "stratum")
        .unionByName(levels, allowMissingColumns=True)
        .fillna(0, ["good", "bad"])
    )
    counts = counts.groupBy("group", "level").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    group_window = Window.partitionBy("group")
    cumulative_window = Window.partitionBy("group").orderBy("level")
    level_stats = struct(
        "level",
        F.sum("good").over(group_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(group_window).alias("n_bad"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    passes = (col("level") == 0) | (col("level") <= LEVELS) & (
        col("at.good_rejected") <= max_rejections("at.n_good")
    )
    certified = counts.select("group", "level", level_stats.alias("at")).where(passes)
    rank_key = struct(col("at.bad_rejected") - col("at.good_rejected"), "level")
    best_levels = (
        certified.groupBy("group")
        .agg(max_by("at", rank_key).alias("at"))
        .select("group", "at.*")
    )
    return Cutoffs(
        stratum,
        rules,
        materialize(lookup_join(groups, best_levels, ["group"]).drop("group")),
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add a `kept` flag and, for rejected documents, a `reason`: 'base' or the rule violated at the lowest level.

    Only the base rules apply to strata without labels. Columns named like the new ones are overwritten.
    """
    key_col = unique_column_name(metrics, "stratum")
    level_col = unique_column_name(metrics, "level")
    levels = cutoffs.table.select(
        col("stratum").alias(key_col), col("level").alias(level_col)
    )
    joined = lookup_join(
        metrics.withColumn(key_col, _stratum_key(cutoffs.stratum)),
        levels,
        [key_col],
        "left",
    )
    rejection = _first_rejection(cutoffs.rules)
    reason = when(col("base_failed"), "base").when(
        rejection["level"] <= col(level_col), rejection["rule"]
    )
    return joined.withColumns({"kept": reason.isNull(), "reason": reason}).drop(
        key_col, level_col
    )

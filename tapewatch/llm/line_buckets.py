"""Build, merge and split the blocking buckets of near-duplicate candidate lines.

An entry is a (`bucket`, `line_id`) row. Every step guarantees that two similar lines still share a bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.staging import broadcast_if_small, stage

# Lines with fewer words than this all fall into the same length band.
_LONG_LINE_WORDS = 2**9

# A word is common in a bucket if at least 1 in N lines contains it. This caps the common words at N lines' worth.
_LINES_PER_COMMON_WORD = 64

# Binary search steps for finding a word's first occurrence in a sorted line. Repeats beyond their sum share an index.
REPEAT_STEPS = (64, 32, 16, 8, 4, 2, 1)


def find_shared_keys(line_keys: DataFrame) -> DataFrame:
    """Stage each `key` shared by multiple lines, with its line count `size`, min/max ids `left`/`right` and `bucket`.

    Keys with the same min and max line id, such as keys from one passage, usually cover the same lines. They are
    assigned the same bucket so that those lines are compared once instead of once per key.
    """
    id_bounds = F.min("line_id").alias("left"), F.max("line_id").alias("right")
    shared_keys = stage(
        line_keys.groupBy("key")
        .agg(F.count("*").alias("size"), *id_bounds)
        .filter(F.col("size") > 1)
    )
    return shared_keys.withColumn("bucket", F.xxhash64("left", "right"))


def filter_linkable_entries(
    entries: DataFrame, may_link: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep the entries that may link to another entry in the same bucket. Buckets must be small.

    `entries` must have `n_words` and one column per sketch field, so both sides of the self-join can reuse one shuffle.
    """

    def line_struct(side: str) -> Column:
        columns = {
            name: F.col(f"{side}.{name}").alias(name) for name in entries.columns
        }
        return F.struct(columns["n_words"], F.struct(*columns.values()).alias("sketch"))

    is_bucket_pair = (F.col("own.bucket") == F.col("other.bucket")) & (
        F.col("own.line_id") != F.col("other.line_id")
    )
    join_condition = is_bucket_pair & may_link(line_struct("own"), line_struct("other"))
    return entries.alias("own").join(
        entries.alias("other"), join_condition, "left_semi"
    )


def with_bucket_size(entries: DataFrame) -> DataFrame:
    """Add `size`, the number of entries in the bucket."""
    return entries.join(
        broadcast_if_small(
            stage(entries.groupBy("bucket").agg(F.count("*").alias("size")))
        ),
        "bucket",
    )


def merge_overlapping_buckets(lines: DataFrame) -> DataFrame:
    """Merge each whole bucket into the largest bucket of its lines, if a majority of them have the same largest bucket.

    Takes lines with a sorted `buckets` array and returns entries. Lines that quote the same passage have few distinct
    bucket sets however many lines there are, so the lookup is done once per set.
    """
    lines = lines.withColumn("kind", F.xxhash64("buckets"))
    n_lines = F.sum("count")
    bucket_sets = lines.groupBy("kind", "buckets").count()
    bucket_sets = stage(
        bucket_sets.select("kind", "count", F.explode("buckets").alias("bucket"))
    )
    with_sizes = bucket_sets.join(
        broadcast_if_small(
            stage(bucket_sets.groupBy("bucket").agg(n_lines.alias("size")))
        ),
        "bucket",
    )
    largest = F.max(F.struct("size", "bucket")).over(Window.partitionBy("kind"))
    votes = (
        with_sizes.withColumn("home", largest["bucket"])
        .groupBy("bucket", "size", "home")
        .agg(n_lines.alias("votes"))
    )
    merge_targets = stage(
        votes.filter(2 * F.col("votes") > F.col("size")).select("bucket", "home")
    )
    with_targets = bucket_sets.join(broadcast_if_small(merge_targets), "bucket", "left")
    merged = stage(
        with_targets.select(
            "kind", F.coalesce("home", "bucket").alias("bucket")
        ).distinct()
    )
    return lines.join(broadcast_if_small(merged), "kind").drop("kind", "buckets")


def split_buckets_by_length(entries: DataFrame, min_percent: int) -> DataFrame:
    """Split buckets into log2 bands of `n_words`. Long lines are also added to the bands of possible shorter matches."""

    def length_band(n_words: Column) -> Column:
        return F.floor(F.log2(F.greatest(n_words, F.lit(_LONG_LINE_WORDS - 1))))

    bands = F.sequence(
        length_band(F.col("n_words") * min_percent / 100), length_band(F.col("n_words"))
    )
    return (
        entries.withColumn("band", F.explode(bands))
        .withColumn("bucket", F.xxhash64("bucket", "band"))
        .drop("band")
    )


def to_occurrence_tokens(sorted_codes: str) -> Column:
    """Convert a line's sorted word codes to a set with a distinct token for each occurrence of a word."""
    steps = F.array(*map(F.lit, REPEAT_STEPS))

    def to_token(code: Column, position: Column) -> Column:
        def step_back(first_index: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_codes, first_index - step) == code, first_index - step
            ).otherwise(first_index)

        is_repeat = F.get(sorted_codes, position - 1) == code
        return F.when(
            is_repeat, code + (position - F.aggregate(steps, position, step_back))
        ).otherwise(code)

    return F.array_distinct(F.transform(sorted_codes, to_token))


def divide_by_words(entries: DataFrame, min_percent: int, max_lines: int) -> DataFrame:
    """Split buckets by prefix filtering on their rarest words. `entries` needs `size`, `n_words` and sorted `tokens`.

    Each line is keyed on one more word than the allowed edits can change, with the bucket's common words ordered last.
    Words from the passage that formed the bucket are the most frequent, so lines that share nothing else are separated.
    The output has `oddity`, which is lowest for the line closest to the set of words found in most of the bucket's
    lines, and `is_hot`, which is true if the new bucket has more than `max_lines` lines.
    """
    entries = stage(entries.select("bucket", "line_id", "size", "n_words", "tokens"))
    token_counts = entries.select(
        "bucket", "size", F.explode("tokens").alias("token")
    ).groupBy("bucket", "size", "token")
    token_counts = token_counts.count().filter(
        F.col("count") * _LINES_PER_COMMON_WORD >= F.col("size")
    )
    common_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("common")
    majority_tokens = F.collect_list(
        F.when(2 * F.col("count") > F.col("size"), F.col("token"))
    ).alias("usual")
    entries = entries.join(
        broadcast_if_small(
            stage(token_counts.groupBy("bucket").agg(common_tokens, majority_tokens))
        ),
        "bucket",
        "left",
    )
    entries = entries.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("common", "usual")}
    )

    tokens_by_rarity = F.concat(
        F.array_except("tokens", "common"), F.array_intersect("common", "tokens")
    )
    max_edits = F.floor(F.col("n_words") * (100 - min_percent) / 100).cast("int")
    keys = F.transform(
        F.slice(tokens_by_rarity, 1, max_edits + 1),
        lambda token: F.xxhash64("bucket", token),
    )
    outlier_score = F.size("tokens") - 2 * F.size(F.array_intersect("usual", "tokens"))
    line_keys = stage(
        entries.select("line_id", outlier_score.alias("oddity"), keys.alias("keys"))
    )
    line_keys = line_keys.select(F.explode("keys").alias("key"), "line_id", "oddity")
    buckets = broadcast_if_small(
        find_shared_keys(line_keys).select(
            "key", "bucket", (F.col("size") > max_lines).alias("is_hot")
        )
    )
    return (
        line_keys.join(buckets, "key")
        .groupBy("bucket", "line_id", "is_hot")
        .agg(F.min("oddity").alias("oddity"))
    )

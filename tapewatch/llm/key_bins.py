"""Find lines that share a key, when nearly all keys are unique to one line.

Shuffling a row and keeping a counter per key would cost more than generating the keys. Instead, each key and its line
are packed into one integer, and these are shuffled as one array per bin of keys. In a sorted bin, the lines that share
a key are adjacent and ordered by length.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.staging import broadcast_if_small, stage
from tapewatch.session import session_options

# A task holds its arrays in memory, so cap the bytes of keys and the number of bins that it reads.
TASK_BYTES = 2**24
_KEYS_PER_BIN, _BINS_PER_TASK = 2**17, 8

# A hot key that would overflow its bin is frequent even in a small sample. These only affect how keys are partitioned.
_LINES_PER_PROBE, _MIN_PROBE_HITS = 2**10, 2**4

# Line length is packed on a log scale.
_LENGTH_BITS, _LENGTHS_PER_DOUBLING = 8, 8

# A key's lines are sliced out of their bin using the smallest of these lengths that covers them all.
_GROUP_SPANS = (2, 4, 16, 64, 2**9, 2**12, 2**15)


def build_bucket_entries(
    lines: DataFrame, min_percent: int, max_lines: int, n_slices: int
) -> DataFrame:
    """Return a `bucket` and `line_id` for each of a line's `keys` that is shared with a line of similar `n_words`.

    Keys with the same first and last line share a bucket, flagged `is_hot` if they have more than `max_lines` lines.
    Key hashes are truncated to be packed with their line, so collisions can merge buckets but never split one.
    """
    # The low 32 bits of a line id are a row counter within its partition, so most of them are unused.
    high = F.shiftright("line_id", 32)
    low = F.col("line_id").bitwiseAND(2**32 - 1)
    max_high, max_low, n_words = (
        lines.agg(F.max(high), F.max(low), F.sum("n_words")).fillna(0).first()
    )
    low_bits = max_low.bit_length()
    id_bits = max_high.bit_length() + low_bits
    log_length = F.floor(F.log2("n_words") * _LENGTHS_PER_DOUBLING)
    member = (
        F.shiftleft(log_length, id_bits)
        .bitwiseOR(F.shiftleft(high, low_bits))
        .bitwiseOR(low)
    )
    groups = _group_by_shared_key(
        lines.select(member.alias("member"), "keys"),
        id_bits + _LENGTH_BITS,
        n_words,
        n_slices,
    )

    def unpack_line_id(member: Column) -> Column:
        packed_id = member.bitwiseAND(2**id_bits - 1)
        return F.shiftleft(F.shiftright(packed_id, low_bits), 32).bitwiseOR(
            packed_id.bitwiseAND(2**low_bits - 1)
        )

    def has_similar_length(offset: int) -> Column:
        length_diff = F.shiftright(
            F.get("members", F.col("position") + offset), id_bits
        ) - F.shiftright("member", id_bits)
        return (
            F.abs(length_diff)
            <= math.floor(math.log2(100 / min_percent) * _LENGTHS_PER_DOUBLING) + 1
        )

    is_frequent = F.col("frequent_key").isNotNull()
    line_ids = F.transform("members", unpack_line_id)
    entries = groups.select(
        "*",
        F.coalesce(
            "frequent_key", F.xxhash64(F.array_min(line_ids), F.array_max(line_ids))
        ).alias("bucket"),
        (is_frequent | (F.size("members") > max_lines)).alias("is_hot"),
    ).select("*", F.posexplode("members").alias("position", "member"))
    entries = entries.filter(
        is_frequent | has_similar_length(-1) | has_similar_length(1)
    )
    return entries.select(
        "bucket", unpack_line_id(F.col("member")).alias("line_id"), "is_hot"
    )


def _group_by_shared_key(
    lines: DataFrame, member_bits: int, n_words: int, n_slices: int
) -> DataFrame:
    """Return the sorted `members` of each shared key. The members of a `frequent_key` are split across several rows."""
    spark = lines.sparkSession
    n_bins = n_words // (n_slices * _KEYS_PER_BIN) + 1
    sampled_lines = lines.filter(
        F.pmod(F.xxhash64("member"), F.lit(_LINES_PER_PROBE)) == 0
    )
    key_counts = (
        sampled_lines.select(F.explode(F.array_distinct("keys")).alias("key"))
        .groupBy("key")
        .count()
    )
    frequent_keys = broadcast_if_small(
        stage(key_counts.filter(F.col("count") >= _MIN_PROBE_HITS))
    )

    exploded = lines.select("member", F.explode("keys").alias("key"))
    # A frequent key is already known to be shared, so its lines need not be co-located. Spread them over negative bins.
    bin_by_key = F.pmod(F.hash("key"), F.lit(n_bins))
    bin_by_line = -1 - F.pmod(F.hash("member"), F.lit(n_bins))
    columns = (
        F.when(F.col("count").isNull(), bin_by_key).otherwise(bin_by_line).alias("bin"),
        F.xxhash64("key")
        .bitwiseAND(-(2**member_bits))
        .bitwiseOR(F.col("member"))
        .alias("packed"),
    )
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_bins // _BINS_PER_TASK
    )
    options = {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            8 * _KEYS_PER_BIN * _BINS_PER_TASK
        ),
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * n_bins + 1
        ),
        # Without whole-stage codegen, every exploded key would get its own copy of the bin.
        "spark.sql.codegen.wholeStage": "true",
    }
    slice_dfs = (
        exploded.filter(F.pmod(F.xxhash64("key"), F.lit(n_slices)) == slice_id)
        for slice_id in range(n_slices)
    )
    binned_dfs = (
        df.join(frequent_keys, "key", "left").select(*columns) for df in slice_dfs
    )
    with session_options(spark, options):
        return reduce(
            DataFrame.union, (stage(_bin_groups(df, member_bits)) for df in binned_dfs)
        ).distinct()


def _bin_groups(binned: DataFrame, member_bits: int) -> DataFrame:
    bins = binned.groupBy("bin").agg(
        F.sort_array(F.collect_list("packed")).alias("sorted")
    )
    start = F.col("first")
    key = F.shiftright("packed", member_bits)
    is_frequent = F.col("bin") < 0

    def has_key(packed: Column) -> Column:
        return F.shiftright(packed, member_bits).eqNullSafe(key)

    def has_key_at(offset: int) -> Column:
        return has_key(F.get("sorted", start + offset))

    group_starts = bins.select(
        "*", F.posexplode_outer("sorted").alias("first", "packed")
    )
    group_starts = group_starts.filter((is_frequent | has_key_at(1)) & ~has_key_at(-1))
    slice_length = F.coalesce(
        *(F.when(~has_key_at(span), span) for span in _GROUP_SPANS), F.size("sorted")
    )
    # Spark copies each row to evaluate a lambda, so first use a generator to trim the bin to roughly the group's size.
    group_starts = group_starts.select(
        "bin",
        "packed",
        F.explode(F.array(F.slice("sorted", start + 1, slice_length))).alias("span"),
    )
    members = F.transform(
        F.filter("span", has_key), lambda packed: packed.bitwiseAND(2**member_bits - 1)
    )
    return group_starts.select(
        F.when(is_frequent, key).alias("frequent_key"),
        F.array_distinct(members).alias("members"),
    )

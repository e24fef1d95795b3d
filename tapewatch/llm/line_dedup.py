"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark expressions.

Each line is tokenised into lowercase words and split into overlapping shingles. An edit changes only the shingles it
touches. So if all lines order their shingles the same way, and each uses one more shingle as join keys than the allowed
edits can change, two similar lines always share a key (prefix filtering; Xiao, Wang and Lin, VLDB 2008). Lines that
share a key are linked if their edit similarity meets the threshold, and only the first occurrence in each connected
component is kept.

Lines that merely quote the same passage also share keys. The resulting hot buckets are merged, then split by their
rarest words. Each line also has a small bit sketch of its words, which prunes most dissimilar pairs within a bucket
with no false negatives. Only the remaining candidate pairs are shuffled and verified.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.columns import with_column_evaluated_once
from tapewatch.llm.key_bins import TASK_BYTES, build_bucket_entries
from tapewatch.llm.line_buckets import (
    REPEAT_STEPS,
    split_buckets_by_length,
    divide_by_words,
    merge_overlapping_buckets,
    with_bucket_size,
    filter_linkable_entries,
    to_occurrence_tokens,
)
from tapewatch.llm.linking import link_buckets
from tapewatch.llm.staging import (
    document_key,
    broadcast_if_small,
    temp_column_name,
    stage,
    stage_result,
    stage_results,
)
from tapewatch.session import session_options

# Shorter shingles need fewer keys, but are shared by far more unrelated lines.
_SHINGLE_WORDS = 3

_LINE_HASH_COLUMNS = ["high_hash", "low_hash"]

# Shuffle the keys of a large corpus in a few sequential slices to reduce peak disk usage.
_WORDS_PER_SLICE, _MAX_SLICES = 2**25, 2

# Bucket entries are sliced too. One entry uses about as much disk as the keys for `_WORDS_PER_ENTRY` words.
_ENTRIES_PER_SLICE, _WORDS_PER_ENTRY = 2**22, 20

# Hashes gain nothing from dictionary encoding or compression, and the legacy format nests arrays one level less.
_KEY_TABLE_OPTIONS = {
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary#keys.array": "false",
    "parquet.block.size": str(TASK_BYTES),
}

# Up to this bucket size, comparing all sketches pairwise is cheaper than splitting the bucket.
_MAX_BUCKET_LINES = 2**10

# Lines of at least `_WIDE_SKETCH_WORDS` words start to saturate the narrow sketch, so they also get a wide one.
_SKETCH_BITS = 256
_WIDE_SKETCH_BITS = 1024
_WIDE_SKETCH_WORDS = 160
_SKETCH_COLUMNS = [f"part_{i}" for i in range(_SKETCH_BITS // 64)]

# XORed into the running sum of word codes before each addition, so that the shingle hash depends on word order.
_ORDER_MASK = 0x9E3779B97F4A7

# Latin-1 symbols and control characters, and the General Punctuation block, whose characters share a UTF-8 lead byte.
_PUNCTUATION_CHARS = "".join(
    f"\\x{code:02X}"
    for code in range(0x100)
    if not chr(code).isalnum() and code != 0x20
)
_WIDE_SIGNS = r"\u2000-\u206F"
_WIDE_SIGN_OPENING = b"\xe2"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Links two normalised lines if their word-level edit similarity, relative to the longer, is at least `min_percent`."""

    min_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def dedup_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    output: str = "n_removed",
) -> DataFrame:
    """Remove lines that duplicate an earlier line from `docs(doc_id, text)`, and add the number removed as `output`.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then by position. Lines with only spaces and
    punctuation are always kept. No rows are dropped: a null text stays null, and a text with all its lines removed
    becomes empty. Rows with the same id and text are treated as one document and get the same result. Other columns
    pass through, except that an existing `output` column is overwritten.
    """
    duplicates = stage_result(
        docs.sparkSession, lambda: _find_duplicate_lines(docs, config)
    )
    document_col = temp_column_name()
    line_nos_col = temp_column_name()
    lines_col = temp_column_name()
    has_duplicates = F.col(line_nos_col).isNotNull()
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), line_nos_col),
        lambda i: F.get(lines_col, i),
    )
    # Without the explode, a downstream filter on `text` would inline the split into `retained_lines` and run it per line.
    split_once = F.explode(F.array(F.when(has_duplicates, F.split("text", "\n"))))
    return (
        docs.join(
            broadcast_if_small(duplicates.toDF(document_col, line_nos_col)),
            document_key() == F.col(document_col),
            "left",
        )
        .withColumn(lines_col, split_once)
        .withColumn(
            "text",
            F.when(has_duplicates, F.array_join(retained_lines, "\n")).otherwise(
                F.col("text")
            ),
        )
        .withColumn(output, F.zeroifnull(F.array_size(line_nos_col)))
        .drop(document_col, line_nos_col, lines_col)
    )


def compute_line_keys(
    docs: DataFrame,
    config: LineSimilarityConfig,
    duplicate_hashes: DataFrame | None = None,
) -> DataFrame:
    """Stage `line_id`, `place`, `is_repeated`, `n_words`, `word_bits` and `keys` for each line with at least one word.

    For lines whose hash is in the staged table `duplicate_hashes`, only the `first` occurrence is included.
    """
    lines = _explode_lines(docs)
    is_repeated = F.lit(False)
    if duplicate_hashes is not None:
        is_repeated = F.col("first").isNotNull()
        lines = lines.join(
            broadcast_if_small(duplicate_hashes), _LINE_HASH_COLUMNS, "left"
        )
        lines = lines.filter(~is_repeated | (F.col("place") == F.col("first")))
    lines = lines.withColumn("words", F.array_remove(_tokenize_line("line"), ""))
    keyed_lines = lines.withColumn("codes", F.transform("words", _encode_word)).select(
        F.monotonically_increasing_id().alias("line_id"),
        "place",
        is_repeated.alias("is_repeated"),
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.transform("codes", _word_bit_index)).alias("word_bits"),
        _blocking_keys("codes", config.min_percent).alias("keys"),
    )
    with session_options(docs.sparkSession, _KEY_TABLE_OPTIONS):
        return stage(keyed_lines)


def line_sketches(lines: DataFrame) -> DataFrame:
    """Return `line_id`, `place`, `n_words` and `sketch` for each keyed line.

    Each word flips one bit of the sketch. Each repeat of a word flips a different bit, so repeats do not cancel out.
    """
    words = lines.select(
        "line_id",
        "n_words",
        "word_bits",
        F.posexplode("word_bits").alias("position", "bit"),
    )
    words = words.withColumn("first", F.col("position"))
    first_index = F.col("first")
    words = words.withColumn(
        "is_repeat", F.get("word_bits", first_index - 1).eqNullSafe(F.col("bit"))
    )
    for step in REPEAT_STEPS:
        is_same_bit = F.col("is_repeat") & (
            F.get("word_bits", first_index - step) == F.col("bit")
        )
        words = words.withColumn(
            "first", F.when(is_same_bit, first_index - step).otherwise(first_index)
        )
    is_long = F.col("n_words") >= _WIDE_SKETCH_WORDS
    width = F.when(is_long, _WIDE_SKETCH_BITS).otherwise(_SKETCH_BITS)
    occurrence_bit = F.col("bit") + (F.col("position") - first_index) * F.hash(
        "bit"
    ).bitwiseOR(1).cast("long")
    words = words.select(
        "line_id", occurrence_bit.bitwiseAND(width - 1).cast("int").alias("bit")
    )

    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 64)
    words = words.select(
        "line_id", F.shiftright("bit", 6).alias("part"), bit_mask.alias("flip")
    )
    wide_cols = [f"wide_{i}" for i in range(_WIDE_SKETCH_BITS // 64)]
    wide_parts = (
        F.zeroifnull(F.expr(f"bit_xor(flip) FILTER (WHERE part = {i})")).alias(name)
        for i, name in enumerate(wide_cols)
    )
    narrow_parts = (
        reduce(
            lambda one, other: one.bitwiseXOR(other),
            map(F.col, wide_cols[i :: len(_SKETCH_COLUMNS)]),
        ).alias(name)
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    sketch = F.struct(*narrow_parts, F.when(is_long, F.array(*wide_cols)).alias("wide"))
    with_sketches = lines.join(words.groupBy("line_id").agg(*wide_parts), "line_id")
    return with_sketches.select("line_id", "place", "n_words", sketch.alias("sketch"))


def encode_words_as_chars(line_col: str) -> Column:
    """Encode a line as one character per word by hashing each word to one of over a million code points."""

    def to_code_point(word: Column) -> Column:
        return F.lpad(
            F.hex(F.pmod(F.xxhash64(word), F.lit(0x100000)) + 0x10000), 8, "0"
        )

    return F.decode(
        F.unhex(
            F.array_join(
                F.transform(
                    F.array_remove(_tokenize_line(line_col), ""), to_code_point
                ),
                "",
            )
        ),
        "UTF-32",
    )


def are_similar(one: Column, other: Column, min_percent: int) -> Column:
    """Check whether the Levenshtein similarity of two strings, relative to the longer, is at least `min_percent`."""
    max_length = F.greatest(F.length(one), F.length(other)).cast("long")
    max_edits = F.floor(max_length * (100 - min_percent) / 100).cast("int")
    return (one == other) | (F.call_function("levenshtein", one, other, max_edits) >= 0)


def may_be_similar(
    one: Column, other: Column, min_percent: int, narrow_only: bool = False
) -> Column:
    """Check whether two lines, given as structs of `n_words` and `sketch`, may be similar. Has no false negatives.

    A word substitution flips at most two sketch bits, and an insertion or deletion flips one. `narrow_only` gives more
    false positives for long lines, but a join on this condition then needs no wide sketches and can use codegen.
    """
    max_length = F.greatest(one["n_words"], other["n_words"])
    length_diff = F.abs(one["n_words"] - other["n_words"])
    scaled_max_edits = max_length * (100 - min_percent)

    def hamming_distance(one: Column, other: Column) -> Column:
        return F.bit_count(one.bitwiseXOR(other))

    def is_within_threshold(distance: Column) -> Column:
        return 50 * (distance + length_diff) <= scaled_max_edits

    narrow_distance = sum(
        hamming_distance(one["sketch"][part], other["sketch"][part])
        for part in _SKETCH_COLUMNS
    )
    is_candidate = (100 * length_diff <= scaled_max_edits) & is_within_threshold(
        narrow_distance
    )
    if narrow_only:
        return is_candidate
    part_distances = F.zip_with(
        one["sketch"]["wide"], other["sketch"]["wide"], hamming_distance
    )
    wide_distance = F.coalesce(
        F.aggregate(part_distances, F.lit(0), lambda acc, x: acc + x), F.lit(0)
    )
    return is_candidate & is_within_threshold(wide_distance)


def _find_duplicate_lines(docs: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return the line numbers to remove per document.

    Exact duplicates are resolved first, so each distinct line is tokenised and keyed only once.
    """
    duplicate_hashes, exact_duplicates = stage_results(
        docs.sparkSession, lambda: _find_exact_duplicates(docs)
    )
    lines = stage_result(
        docs.sparkSession,
        lambda: _find_candidate_lines(
            compute_line_keys(docs, config, duplicate_hashes), config
        ),
    )
    components = _cluster_similar_lines(docs, lines, config).toDF(
        "line_id", "component"
    )
    members = components.union(
        components.withColumn("line_id", F.col("component")).distinct()
    )
    members = stage(members.join(lines, "line_id").select("component", "place"))
    first_occurrences = members.groupBy("component").agg(F.min("place").alias("place"))
    return _group_lines_by_document(
        exact_duplicates.union(
            members.join(first_occurrences, "place", "left_anti").select("place")
        )
    )


def _find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the hash and `first` position of each duplicated line, and the positions of its later occurrences."""
    occurrences = stage(_explode_lines(docs).drop("line"))
    hash_counts = occurrences.groupBy(*_LINE_HASH_COLUMNS).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicate_hashes = stage(hash_counts.filter(F.col("copies") > 1).drop("copies"))
    duplicates = occurrences.join(
        broadcast_if_small(duplicate_hashes), _LINE_HASH_COLUMNS
    ).filter(F.col("place") != F.col("first"))
    return duplicate_hashes, duplicates.select("place")


def _find_candidate_lines(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Return one row per line that shares a key with another, with its sketch, `buckets` and `hot_buckets`."""
    # Duplicate input rows each produce a first occurrence with the same `place`, so keep only one of them.
    first_occurrences = lines.filter("is_repeated").select("place", "line_id")
    redundant = first_occurrences.join(
        first_occurrences.groupBy("place").agg(F.min("line_id").alias("line_id")),
        "line_id",
        "left_anti",
    )
    lines = lines.join(
        broadcast_if_small(stage(redundant.select("line_id"))), "line_id", "left_anti"
    )

    n_slices = min(
        _collect_sum(lines, F.col("n_words")) // _WORDS_PER_SLICE + 1, _MAX_SLICES
    )
    entries = build_bucket_entries(
        lines, config.min_percent, _MAX_BUCKET_LINES, n_slices
    )
    bucket, is_hot = F.col("bucket"), F.col("is_hot")
    small_buckets = F.collect_set(F.when(~is_hot, bucket))
    hot_buckets = F.sort_array(F.collect_set(F.when(is_hot, bucket)))
    buckets_by_line = stage(
        entries.groupBy("line_id").agg(
            small_buckets.alias("buckets"), hot_buckets.alias("hot_buckets")
        )
    )
    candidates = lines.join(
        broadcast_if_small(buckets_by_line.select("line_id")), "line_id", "left_semi"
    )
    return line_sketches(candidates).join(buckets_by_line, "line_id")


def _cluster_similar_lines(
    docs: DataFrame, lines: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the connected components of the candidate lines, as links from each `line_id` to its component's lowest."""
    spark = docs.sparkSession
    n_words = _collect_sum(lines, F.col("n_words"))
    slice_size = max(n_words // _WORDS_PER_ENTRY, _ENTRIES_PER_SLICE)
    may_link = partial(may_be_similar, min_percent=config.min_percent)
    may_link_narrow = partial(may_link, narrow_only=True)
    narrow_cols = [
        "line_id",
        "n_words",
        *(f"sketch.{part}" for part in _SKETCH_COLUMNS),
    ]
    link_cols = {
        name: F.col(name) for name in ("oddity", "doc_id", "n_words", "sketch")
    }

    def split_into_slices(entries: DataFrame) -> list[DataFrame]:
        return _split_by_hash(entries, "bucket", entries.count() // slice_size + 1)

    small_entries = lines.select(*narrow_cols, "buckets").withColumn(
        "bucket", F.explode("buckets")
    )
    linkable_slices = (
        filter_linkable_entries(part, may_link_narrow)
        for part in split_into_slices(small_entries.drop("buckets"))
    )
    entries = reduce(
        DataFrame.union,
        (stage(part.select("bucket", "line_id")) for part in linkable_slices),
    )
    hot_lines = lines.filter(F.size("hot_buckets") > 0).select(
        "line_id", "n_words", F.col("hot_buckets").alias("buckets")
    )
    candidate_ids = broadcast_if_small(
        entries.select("line_id").union(hot_lines.select("line_id"))
    )
    candidates = stage(
        lines.drop("buckets", "hot_buckets").join(candidate_ids, "line_id", "left_semi")
    )
    texts = _join_line_text(docs, candidates)

    def verify(pairs: DataFrame) -> DataFrame:
        return stage_result(
            spark,
            lambda: _verify_pairs(pairs, texts, config, max(n_words, _WORDS_PER_SLICE)),
        )

    def link_entries(entries: DataFrame, known_links: DataFrame | None) -> DataFrame:
        entries = entries.join(candidates, "line_id").withColumn(
            "doc_id", F.col("place.doc_id")
        )
        entries = stage(
            entries.select("bucket", F.col("line_id").alias("node"), *link_cols)
        )
        return link_buckets(entries, link_cols, may_link, verify, known_links)

    def prune_by_sketch(split_entries: DataFrame) -> DataFrame:
        # The larger the original bucket, the more lines share a rare word by chance and have nothing else in common.
        sketches = broadcast_if_small(
            lines.filter(F.size("hot_buckets") > 0).select(*narrow_cols)
        )
        retained = split_entries.filter("is_hot")
        for part in split_into_slices(split_entries.filter(~F.col("is_hot"))):
            with_sketches = part.repartition("bucket").join(sketches, "line_id")
            retained = retained.union(
                stage(
                    filter_linkable_entries(with_sketches, may_link_narrow).select(
                        *split_entries.columns
                    )
                )
            )
        return retained.groupBy("bucket", "line_id").agg(
            F.min("oddity").alias("oddity")
        )

    entries = entries.withColumn("oddity", F.lit(0))
    if not hot_lines.isEmpty():
        entries = entries.unionByName(
            stage_result(
                spark,
                lambda: prune_by_sketch(
                    _split_hot_buckets(hot_lines, texts, config, slice_size)
                ),
            )
        )
    links = None
    for part in split_into_slices(entries):
        links = stage_result(spark, partial(link_entries, part, links)).toDF(
            "left", "right"
        )
    return links


def _split_hot_buckets(
    hot_df: DataFrame,
    texts: DataFrame,
    config: LineSimilarityConfig,
    words_per_slice: int,
) -> DataFrame:
    """Split hot buckets and return the replacement entries with `bucket`, `line_id`, `is_hot` and `oddity`."""
    entries = stage(
        with_bucket_size(
            stage(
                split_buckets_by_length(
                    merge_overlapping_buckets(hot_df), config.min_percent
                )
            )
        )
    )
    is_hot = F.col("size") > _MAX_BUCKET_LINES
    hot_df = entries.filter(is_hot)
    split_entries = entries.filter(~is_hot).select(
        "bucket", "line_id", is_hot.alias("is_hot"), F.lit(0).alias("oddity")
    )
    texts = texts.join(
        broadcast_if_small(hot_df.select("line_id")), "line_id", "left_semi"
    )
    codes = F.sort_array(
        F.transform(F.array_remove(_tokenize_line("line"), ""), _encode_word)
    )
    line_tokens = stage(
        with_column_evaluated_once(texts, "codes", codes).select(
            "line_id", to_occurrence_tokens("codes").alias("tokens")
        )
    )
    for part in _split_by_hash(
        hot_df, "bucket", _collect_sum(hot_df, F.col("n_words")) // words_per_slice + 1
    ):
        with_tokens = line_tokens.join(broadcast_if_small(part), "line_id")
        split_buckets = partial(
            divide_by_words, with_tokens, config.min_percent, _MAX_BUCKET_LINES
        )
        split_entries = split_entries.unionByName(
            stage_result(texts.sparkSession, split_buckets)
        )
    return split_entries


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    config: LineSimilarityConfig,
    words_per_slice: int,
) -> DataFrame:
    """Return the pairs that are similar. A line's words are shuffled once per pair, so large inputs are sliced."""
    pairs = stage(pairs)
    if not pairs.count():
        return pairs
    pair_counts = stage(
        pairs.select(F.explode(F.array("left", "right")).alias("line_id"))
        .groupBy("line_id")
        .count()
    )
    texts = texts.join(broadcast_if_small(pair_counts), "line_id")
    texts = stage(
        texts.select("line_id", encode_words_as_chars("line").alias("symbols"), "count")
    )
    n_words, texts = _collect_sum(
        texts, F.length("symbols") * F.col("count")
    ), texts.drop("count")

    def filter_similar(part: DataFrame) -> DataFrame:
        part = broadcast_if_small(part)
        left_df = texts.toDF("left", "one").join(part, "left")
        right_df = texts.toDF("right", "other").join(part, "right")
        part = left_df.join(right_df, ["left", "right"])
        return part.filter(
            are_similar(F.col("one"), F.col("other"), config.min_percent)
        ).select("left", "right")

    parts = _split_by_hash(pairs, "left", n_words // words_per_slice + 1)
    return reduce(DataFrame.union, (stage(filter_similar(part)) for part in parts))


def _split_by_hash(df: DataFrame, key: str, n_slices: int) -> list[DataFrame]:
    return [
        df.filter(F.pmod(F.xxhash64(key), F.lit(n_slices)) == i)
        for i in range(n_slices)
    ]


def _collect_sum(df: DataFrame, value: Column) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def _word_bit_index(code: Column) -> Column:
    return code.bitwiseAND(_WIDE_SKETCH_BITS - 1)


def _encode_word(word: Column) -> Column:
    """Pack a word's negated length into the top byte and its hash below, with headroom in both to sum over a shingle."""
    negated_length = -F.least(F.octet_length(word), F.lit(127 // _SHINGLE_WORDS)).cast(
        "long"
    )
    return F.shiftleft(negated_length, 56).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64(word), 12)
    )


def _blocking_keys(codes_col: str, min_percent: int) -> Column:
    """Return the hashes of a line's longest shingles, which tend to be its rarest. The line is padded at both ends."""
    max_edit_percent = 100 - min_percent
    n_words = F.size(codes_col).cast("long")
    # Cap the shingle width: edits spaced closer together than the width could change every shingle.
    width = min(_SHINGLE_WORDS, 100 // max(max_edit_percent, 1))

    def extend_shingle(shingle: Column, code: Column) -> Column:
        # `code` is null only past the end of the line. Arrays with non-nullable elements sort several times faster.
        return F.coalesce(
            shingle.bitwiseXOR(_ORDER_MASK) + code,
            shingle.bitwiseXOR(_ORDER_MASK),
            F.lit(0),
        )

    def shift_codes(offset: int) -> Column:
        return (
            F.concat(F.array_repeat(F.lit(0).cast("long"), offset), codes_col)
            if offset
            else F.col(codes_col)
        )

    shingles = shift_codes(width - 1)
    for offset in reversed(range(width - 1)):
        shingles = F.zip_with(shingles, shift_codes(offset), extend_shingle)

    max_edits = F.floor(n_words * max_edit_percent / 100)
    max_changed = max_edits * width
    if max_edit_percent:
        # A longer match may be allowed one more edit, but each insertion changes one shingle fewer than other edits.
        n_insertions = F.ceil((max_edits + 1) * 100 / max_edit_percent) - n_words
        max_changed = F.greatest(
            max_changed,
            F.when(n_insertions <= max_edits + 1, max_changed + width - n_insertions),
        )
    return F.slice(F.sort_array(shingles), 1, (max_changed + 1).cast("int"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return the position (`place`), text (`line`) and hash columns of each line with at least one word."""
    lines = docs.select(document_key().alias("document"), "text").select(
        "document.*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.col("line").rlike(f"[^ {_PUNCTUATION_CHARS}{_WIDE_SIGNS}]"))
    return lines.select(
        _line_position_struct(), "line", F.xxhash64("line"), F.hash("line")
    ).toDF("place", "line", *_LINE_HASH_COLUMNS)


def _join_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Stage the `line_id` and text (`line`) of the staged `lines`. Texts are shuffled only if duplicate rows repeat them."""
    lines_by_document = lines.groupBy(_document_struct()).agg(
        F.collect_list(F.struct("line_id", "place.line_no")).alias("wanted")
    )
    texts = stage(
        docs.select(document_key().alias("document"), "text")
        .join(broadcast_if_small(stage(lines_by_document)), "document")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select("lines", F.inline("wanted"))
        .select("line_id", F.get("lines", "line_no").alias("line"))
    )
    return texts if texts.count() == lines.count() else stage(texts.distinct())


def _group_lines_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy(_document_struct()).agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _document_struct() -> Column:
    return F.struct("place.doc_id", "place.text_hash").alias("document")


def _line_position_struct() -> Column:
    return F.struct("doc_id", "text_hash", "line_no").alias("place")


def _tokenize_line(line_col: str) -> Column:
    """Split a line into lowercase words. Consecutive spaces or punctuation marks produce empty strings.

    Java matches a Latin-1 character class much faster than a wider one, so the wider class is only applied to lines
    that need it.
    """
    has_unicode_punctuation = F.contains(
        F.col(line_col).cast("binary"), F.lit(_WIDE_SIGN_OPENING)
    )
    cleaned = F.when(
        has_unicode_punctuation, F.regexp_replace(line_col, f"[{_WIDE_SIGNS}]", " ")
    ).otherwise(F.col(line_col))
    return F.split(
        F.regexp_replace(F.lower(cleaned), f"[{_PUNCTUATION_CHARS}]", " "), " "
    )

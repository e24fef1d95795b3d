"""Finding license statements with ordered signature rules, in built-in expressions only.

The rules are in `license_rules.txt`. A text is tried only against those whose keyword it has. Where detections
overlap, one of a stronger kind suppresses one of a weaker kind; within a kind, a detection is suppressed by one that
contains it, and of two over the same words the earlier rule stays.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.llm.staging import document_key

# The kinds of rule from the strongest on, and how sure each makes it that a text is under some terms.
CONFIDENCE_BY_KIND = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "name": 0.6,
    "phrase": 0.6,
    "hint": 0.3,
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseRule:
    """Every match of `pattern` has `keyword` as a word. A rule without a label only suppresses others."""

    kind: str
    label: str | None
    keyword: str
    pattern: str


def parse_rules(source: str) -> list[LicenseRule]:
    """Rules from text in the format of `license_rules.txt`."""
    rules, abbreviations, section = [], {}, None
    for line in source.splitlines():
        if not line.strip() or line.startswith("#"):
            continue
        if line.startswith("["):
            section = line.strip("[] ")
        elif section == "abbreviations":
            name, meaning = line.split(maxsplit=1)
            abbreviations[name] = meaning
        elif section in CONFIDENCE_BY_KIND:
            label, keyword, pattern = line.split(maxsplit=2)
            pattern = re.sub(r"<\w+>", lambda name: abbreviations[name[0]], pattern)
            rules.append(
                LicenseRule(section, None if label == "-" else label, keyword, pattern)
            )
        else:
            raise ValueError(f"unknown kind of rule: {section}")
    return rules


def load_default_rules() -> list[LicenseRule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Per document of `docs(doc_id, text)`: `n_words`, all `detections`, and the `labels` and `score` of those left.

    Words are runs of anything but ASCII punctuation, controls and spaces, numbered from 0, and the case of A to Z is
    ignored. A detection has `first_word`, `end_word` (exclusive), the number of its `rule`, `kind`, `label` and
    `suppressed`. A null or empty text has no words or labels and scores 0. Rows equal in id and text give one row,
    also if the id is null. Other columns are ignored. The texts are read once and never shuffled.
    """
    rules = load_default_rules() if rules is None else rules
    detections = _mark_suppressed(_find_detections(docs, rules))
    detection = F.struct(
        "first_word", "end_word", "rule", "kind", "label", "suppressed"
    )
    stands = ~F.col("suppressed") & F.col("label").isNotNull()
    confidence = F.get(F.lit(list(CONFIDENCE_BY_KIND.values())), "strength")
    return (
        detections.groupBy("document", "n_words")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("rule").isNotNull(), detection))
            ).alias("detections"),
            F.sort_array(F.collect_set(F.when(stands, F.col("label")))).alias("labels"),
            F.max(F.when(stands, confidence).otherwise(0.0)).alias("score"),
        )
        .select("document.doc_id", "n_words", "detections", "labels", "score")
    )


def _find_detections(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """A row for every match of a rule, or one without a rule for a document that has no match."""

    def of_rule(values: list, data_type: str, number: Column) -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), number)

    # The Kelvin sign is the one letter beyond ASCII that would turn into a plain ASCII letter.
    lowered = F.lower(
        F.replace(
            F.coalesce("text", F.lit("")),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{DEGREE SIGN}"),
        )
    )
    words = docs.select(
        document_key().alias("document"),
        F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words"),
    )

    gates: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        gates.setdefault(rule.keyword, []).append(number)
    keywords = F.lit(list(gates)).cast("array<string>")
    rules_of = F.map_from_arrays(
        keywords, F.array(*map(F.lit, gates.values())).cast("array<array<int>>")
    )
    gated = words.select(
        "document",
        "words",
        F.flatten(
            F.transform(
                F.array_intersect("words", keywords), lambda keyword: rules_of[keyword]
            )
        ).alias("tried"),
    ).select(
        "document",
        "tried",
        F.size("words").cast("long").alias("n_words"),
        F.when(
            F.size("tried") > 0, F.concat(F.lit(" "), F.array_join("words", " "))
        ).alias("spaced"),
    )

    # Every word has one space before it, so the spaces in a match and in the gap before it give its position.
    pattern = of_rule(
        [f" (?:{rule.pattern})(?![^ ])" for rule in rules], "string", F.col("rule")
    )
    gaps = F.split("spaced", pattern)
    matches = F.regexp_extract_all("spaced", pattern, 0)
    steps = F.arrays_zip(
        F.transform(gaps, _count_spaces).alias("gap"),
        F.transform(matches, _count_spaces).alias("width"),
    )
    match = F.when(
        F.col("step.width") > 0, F.struct("rule", "match_no", "step.gap", "step.width")
    )
    found = (
        gated.select(
            "document", "n_words", "spaced", F.explode_outer("tried").alias("rule")
        )
        .select(
            "document",
            "n_words",
            "rule",
            F.posexplode_outer(steps).alias("match_no", "step"),
        )
        .select("document", "n_words", match.alias("match"))
        .distinct()
        .repartition("document")
        .select("document", "n_words", "match.*")
    )
    so_far = Window.partitionBy("document", "rule").orderBy("match_no")
    return found.withColumn(
        "end_word", F.sum(F.col("gap") + F.col("width")).over(so_far)
    ).withColumns(
        {
            "first_word": F.col("end_word") - F.col("width"),
            "kind": of_rule([rule.kind for rule in rules], "string", F.col("rule")),
            "label": of_rule([rule.label for rule in rules], "string", F.col("rule")),
            "strength": of_rule(
                [list(CONFIDENCE_BY_KIND).index(rule.kind) for rule in rules],
                "int",
                F.col("rule"),
            ),
        }
    )


def _mark_suppressed(detections: DataFrame) -> DataFrame:
    """Sweep over each document's detections from both ends, so that none is compared with all the others."""
    first = F.col("first_word")
    end = F.col("end_word")
    strength = F.col("strength")
    document = Window.partitionBy("document").rowsBetween(Window.unboundedPreceding, -1)
    before = document.orderBy(first, end.desc(), "rule")
    after = document.orderBy(first.desc(), end, F.desc("rule"))

    verdicts = []
    for level in range(len(CONFIDENCE_BY_KIND)):
        is_contained = F.max(F.when(strength == level, end)).over(before) >= end
        stronger_before = F.max(F.when(strength < level, end)).over(before) > first
        stronger_after = F.min(F.when(strength < level, first)).over(after) < end
        verdicts.append(is_contained | stronger_before | stronger_after)
    return detections.withColumn(
        "suppressed", F.coalesce(F.get(F.array(*verdicts), strength), F.lit(False))
    )


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

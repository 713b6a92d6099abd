"""Quality filtering with thresholds fitted on the corpus, per language and source.

Distributions differ between languages and sites, so the rules have no fixed cutoffs. Each group's
values go into a quantile sketch with logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019),
whose quartiles set the group's thresholds. Sketches merge by adding counts, so the thresholds do
not depend on partitioning, and a small group can fall back to its language's or the corpus's sketch.

Everything is a Spark SQL expression, and text statistics are computed only once.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    min_by,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from footfall.llm.frames import (
    document_key,
    let,
    stored,
    text_or_empty,
    temp_column_name,
)
from footfall.operators.joins import salted_join
from footfall.runtime.parallel import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_DOCUMENTS = 100
IQR_MULTIPLIER = 3.0
SKETCH_RELATIVE_ERROR = 0.005

_WORD = r"[^\x20\x09-\x0D]+"
_OWN, _LANGUAGE, _CORPUS = range(3)


class QualityRule(NamedTuple):
    """An outlier check on the ratio of two counts, based on the group's interquartile range (IQR)."""

    name: str
    count: str
    per: str
    least_spread: float
    """Lower bound on the IQR, so that a low-variance group does not get overly strict thresholds."""
    fails_low: bool = False
    fails_high: bool = True

    @property
    def value(self) -> Column:
        return coalesce(try_divide(self.count, self.per), lit(0.0))


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.75, fails_low=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.15),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.1),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, the :func:`compute_text_stats` counts and quality flags.

    ``base_failed`` flags texts that are too short (including null and empty ones) or mostly repeated.
    ``failed_rules`` lists the rules whose value is more than ``iqr_multiplier`` times the IQR outside
    the quartiles; a value exactly at a threshold passes. ``kept`` is true if both checks pass.

    A null ``lang`` or ``source`` is a regular grouping value. The sketches count every duplicate row
    and exclude texts without words. A group with fewer than ``min_group_documents`` falls back to
    its language's thresholds, or to the corpus-wide ones if the language is also too small.
    """
    stats = stored(compute_text_stats(docs))
    thresholds = stored(
        fit_thresholds(stats, rules, iqr_multiplier, min_group_documents)
    )

    def name_if_failed(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(
            (rule.value < bounds["low"]) | (rule.value > bounds["high"]), rule.name
        )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        salted_join(stats, thresholds, ["group"], "documents")
        .withColumns(
            {
                "base_failed": base_failed,
                "failed_rules": array_compact(array(*map(name_if_failed, rules))),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("key.doc_id", *stats.columns, "base_failed", "failed_rules", "kept")
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    key_col = temp_column_name(docs)
    rejected = (
        assess_quality(docs, **options)
        .filter(~col("kept"))
        .select(struct("key", "group").alias(key_col))
    )
    join_key = struct(document_key().alias("key"), _group_key().alias("group"))
    return docs.join(rejected.distinct(), join_key == col(key_col), "left_anti")


def _group_key() -> Column:
    return struct("lang", "source")


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, its ``group`` (language and source) and the counts used by the rules."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        document_key().alias("key"),
        _group_key().alias("group"),
        text_or_empty().alias("text"),
        regexp_extract_all(text_or_empty(), lit(_WORD), 0).alias("words"),
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _words_in_repeated_trigrams),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    }
    return tokenized.select(
        "key",
        "group",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorts integers that pack each trigram's hash and position, and compares words only where hashes match.
    """

    def pack_hash_and_position(word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32).bitwiseOR(
            pos
        )

    def unpack_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, 3)).alias("triple"), pos.alias("at")
        )

    packed = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_hash_and_position
    )
    candidates = _filter_duplicate_entries(packed, lambda entry: shiftright(entry, 32))
    repeats = _filter_duplicate_entries(
        transform(candidates, unpack_trigram), lambda entry: entry["triple"]
    )
    covered_positions = transform(
        repeats, lambda entry: sequence(entry["at"], entry["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def build_quantile_sketch(
    stats: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count ``documents`` per ``group``, ``rule`` and ``level``, the representative value of a bucket.

    Levels grow by a constant factor, so a sketch has a few thousand at most. Texts without words
    are counted under a null level.
    """
    gamma = (1 + SKETCH_RELATIVE_ERROR) / (1 - SKETCH_RELATIVE_ERROR)
    values = posexplode(
        array(*(when(col("n_words") > 0, rule.value) for rule in rules))
    )
    upper_bound = F.pow(lit(gamma), ceil(log(gamma, "value")))
    level = when(col("value") == 0, 0.0).otherwise(
        upper_bound * (1 - SKETCH_RELATIVE_ERROR)
    )
    return (
        stats.select("group", values.alias("rule", "value"))
        .groupBy("group", "rule", level.alias("level"))
        .agg(F.count("*").alias("documents"))
    )


def fit_thresholds(
    stats: DataFrame,
    rules: Sequence[QualityRule],
    iqr_multiplier: float,
    min_group_documents: int,
) -> DataFrame:
    """Return each ``group`` with its ``documents`` count and ``limits``: a nullable ``low`` and ``high`` per rule."""
    sketches = stored(build_quantile_sketch(stats, rules))
    first_rule_count = when(col("rule") == 0, col("documents"))

    def build_scope_key(scope: int) -> Column:
        language = when(lit(scope <= _LANGUAGE), col("group.lang"))
        source = when(lit(scope == _OWN), col("group.source"))
        return struct(
            lit(scope).alias("width"), language.alias("lang"), source.alias("source")
        )

    def fit_bounds(rule_index: int, rule: QualityRule) -> Column:
        quartiles = percentile(
            when(col("rule") == rule_index, col("level")),
            [0.25, 0.75],
            col("documents"),
        )
        margin = iqr_multiplier * greatest(
            quartiles[1] - quartiles[0], lit(rule.least_spread)
        )
        low = when(lit(rule.fails_low), quartiles[0] - margin)
        high = when(lit(rule.fails_high), quartiles[1] + margin)
        return struct(low.alias("low"), high.alias("high")).alias(rule.name)

    scopes = explode(array(*map(build_scope_key, (_OWN, _LANGUAGE, _CORPUS))))
    eligible_scopes = (
        sketches.filter(col("level").isNotNull())
        .withColumn("scope", scopes)
        .groupBy("scope")
        .agg(
            F.sum(first_rule_count).alias("size"),
            struct(*(fit_bounds(*pair) for pair in enumerate(rules))).alias("limits"),
        )
        .filter((col("size") >= min_group_documents) | (col("scope.width") == _CORPUS))
    )
    most_specific_limits = min_by(
        "limits", when(col("limits").isNotNull(), col("scope.width"))
    )
    return (
        sketches.groupBy("group")
        .agg(F.sum(first_rule_count).alias("documents"))
        .withColumn("scope", scopes)
        .join(broadcast_if_small(eligible_scopes), "scope", "left")
        .groupBy("group", "documents")
        .agg(most_specific_limits.alias("limits"))
    )

"""Queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``.

Where SQL can express a query's result, or its fixed columns, the DuckDB reference SQL follows it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lpad,
    regexp_replace,
    sha2,
    size,
    translate,
    trim,
)

from footfall.llm.decontamination import find_contamination
from footfall.llm.frames import text_or_empty
from footfall.llm.language_id import LanguageIdentifier
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import delete_repeated_lines
from footfall.llm.main_text import BlockLabeller
from footfall.llm.packing import explode_pieces, pack_sequences
from footfall.llm.quality import assess_quality
from footfall.llm.simhash import group_near_duplicates
from footfall.llm.substring_dedup import remove_repeated_substrings
from footfall.llm.tables import read_corpus_table
from footfall.llm.toxicity import ToxicityModel

_SPLIT_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_length(col_name: str) -> Column:
    return size(col_name).cast("bigint")


def _in_fold(fold: int, folds: int) -> Column:
    """Flag rows in the held-out fold. A null id gives null, which also excludes the row from training."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, that language's share and the number of languages detected.

    A third of the documents are held out of training.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out,
        "lang_pred",
        "score",
        _array_length("languages").alias("n_languages"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, with boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. A fifth of the labels are held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return explode_pieces(pack_sequences(_read_documents(spark, data_dir))).drop(
        "token_ids"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
patterns AS (
    SELECT item, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM items WHERE len(words) > 0),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM places),
runs AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM patterns)) AS size FROM ahead),
covered AS (
    SELECT doc_id, item, unnest(range(place, place + runs.size)) AS place
    FROM runs JOIN patterns
        ON runs.size = patterns.size AND array_to_string(following[1:runs.size], ' ') = run),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 13-gram duplicates of earlier documents, and hash the rest."""
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = f"""
WITH docs AS (SELECT doc_id, {_SPLIT_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT doc_id, place, word, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM runs),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM docs) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


QUALITY_COUNTS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, {_SPLIT_WORDS_SQL} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
twice AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM twice) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names, and those whose notices approximately match its lines."""
    labels = (array_join(name, ",").alias(name) for name in ("base_labels", "labels"))
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *labels, "score"
    )


LICENSE_PHRASES_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs),
runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM places),
found AS (
    SELECT doc_id, place, CASE
        WHEN run ^@ 'gnu general public license ' THEN 'gpl' WHEN run ^@ 'apache license ' THEN 'apache'
        WHEN run ^@ 'cc by ' THEN 'cc-by' WHEN run ^@ 'mit license ' THEN 'mit' END AS name
    FROM runs WHERE name IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(name) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id) GROUP BY ALL
"""


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and the deleted line count."""
    return delete_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", _array_length("deleted_lines").alias("n_deleted"), "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    hex_fingerprint = translate(lpad(F.hex("fingerprint"), 16, "0"), "ABCDEF", "abcdef")
    return group_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last preserve their input columns, regardless of name, and every stage accepts an empty
DataFrame. See the operators' docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.frames import stored
from footfall.llm.line_dedup import deduplicate_lines
from footfall.llm.packing import explode_pieces, pack_sequences
from footfall.llm.quality import drop_low_quality
from footfall.llm.simhash import drop_near_duplicates
from footfall.llm.tables import read_corpus_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or an outlier for its language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and recompute ``n_chars``. Drop documents that lose all words."""
    return deduplicate_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Repeated rows count as duplicates, as do texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every document, returning one row per piece with its token IDs and sequence position."""
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

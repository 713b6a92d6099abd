"""Term extraction, a vocabulary of the most frequent terms, and L2-normalized TF-IDF vectors.

Documents are rows with a ``text`` column. Fitting shuffles only per-term counts. The resulting
vocabulary is bounded in size, so documents can be vectorized without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from footfall.functions.text import tokens
from footfall.operators.ordered import get_top_n_rows
from footfall.runtime.parallel import ensure_min_partitions
from footfall.sources.tables import create_local_df

MAX_TERMS = 20_000
MAX_INLINE_STOP_WORDS = 10_000

# Sentinel added to every document to count documents without another scan. Real tokens are never empty.
_DOCUMENT_MARKER = ""


def with_terms(
    documents: DataFrame, stop_words: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Add ``token_count`` and ``terms``, the tokens in their original order with stop words removed.

    Small stop word lists are inlined in the query plan. Larger ones are applied with an anti join.
    """
    tokenized_df = documents.withColumn("_tokens", tokens(col("text")))
    stop_word_rows = stop_words.select("word").dropna().take(MAX_INLINE_STOP_WORDS + 1)
    if len(stop_word_rows) <= MAX_INLINE_STOP_WORDS:
        terms = F.filter(
            "_tokens", lambda token: ~token.isin([row.word for row in stop_word_rows])
        )
    else:
        terms_df = (
            tokenized_df.select(key, posexplode("_tokens").alias("position", "word"))
            .join(stop_words, "word", "left_anti")
            .groupBy(key)
            .agg(sort_array(collect_list(struct("position", "word"))).alias("_kept"))
        )
        tokenized_df = tokenized_df.join(terms_df, key, "left")
        terms = coalesce("_kept.word", array())
    return tokenized_df.select(
        *documents.columns,
        size("_tokens").cast("bigint").alias("token_count"),
        terms.alias("terms"),
    )


def _count_terms(documents: DataFrame) -> DataFrame:
    """Compute each token's ``occurrences`` and ``doc_count`` in one pass that shuffles only counts.

    Each document's distinct tokens are prepended to its full token list, so an entry's position
    determines which count it contributes to.
    """
    texts = ensure_min_partitions(
        documents.filter(col("text").isNotNull()).select("text")
    )
    is_distinct_entry = col("position") < col("distinct_count")
    return (
        texts.select(tokens(col("text")).alias("tokens"))
        .withColumn(
            "distinct", array_append(array_distinct("tokens"), _DOCUMENT_MARKER)
        )
        .select(
            size("distinct").alias("distinct_count"),
            concat("distinct", "tokens").alias("listed"),
        )
        # Plain posexplode would add an empty-array filter that tokenizes each text a second time.
        .select("distinct_count", posexplode_outer("listed").alias("position", "term"))
        .groupBy("term")
        .agg(
            count_if(~is_distinct_entry).alias("occurrences"),
            count_if(is_distinct_entry).alias("doc_count"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code-point order with their corpus frequencies. ``documents`` is the corpus size."""

    terms: Sequence[str]
    occurrences: Sequence[int]
    doc_counts: Sequence[int]
    documents: int

    @classmethod
    def fit(
        cls, documents: DataFrame, stop_words: DataFrame, max_terms: int = MAX_TERMS
    ) -> "Vocabulary":
        """Select the most frequent terms in the non-null texts, breaking ties in code-point order."""
        is_marker = col("term") == _DOCUMENT_MARKER
        is_stop_word = (col("term") == col("word")) & ~is_marker
        term_counts = _count_terms(documents).join(
            stop_words, is_stop_word, "left_anti"
        )
        top_terms = get_top_n_rows(
            term_counts, max_terms + 1, ~is_marker, desc("occurrences"), col("term")
        ).toArrow()
        num_documents = top_terms["doc_count"][0].as_py() if top_terms.num_rows else 0
        term_stats = top_terms.slice(1).sort_by("term").to_pydict()
        return cls(
            term_stats["term"],
            term_stats["occurrences"],
            term_stats["doc_count"],
            num_documents,
        )

    @property
    def idf(self) -> np.ndarray:
        """Smoothed inverse document frequencies. A term found in every document has an IDF of 1."""
        return (
            np.log((1 + self.documents) / (1 + np.array(self.doc_counts, dtype=float)))
            + 1
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with one row per term."""
        indexes = range(len(self.terms))
        return create_local_df(
            spark,
            zip(self.terms, indexes, self.occurrences, self.doc_counts, self.idf),
            "term string, term_index int, occurrences bigint, doc_count bigint, idf double",
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the sparse vectors ``counts`` and ``features`` to a batch or streaming DataFrame.

        Features are term counts times IDF, L2-normalized. Out-of-vocabulary terms are ignored, and
        a text with no vocabulary terms gets empty vectors.
        """
        tokenized_df = documents.withColumn("_tokens", tokens(col("text")))
        counts_df = self._counter(documents.sparkSession).transform(tokenized_df)
        weighted_df = scale_vectors(
            counts_df.withMetadata("counts", {}), "counts", self.idf, "_weighted"
        )
        features_df = Normalizer(
            p=2.0, inputCol="_weighted", outputCol="features"
        ).transform(weighted_df)
        return features_df.drop("_tokens", "_weighted")

    def sparse_rows(self, documents: DataFrame) -> DataFrame:
        """Add the vectors as parallel arrays: ascending ``term_indexes``, ``term_counts`` and ``weights``."""
        counts = unwrap_udt("counts")
        features = unwrap_udt("features")
        return self.transform(documents).select(
            *documents.columns,
            counts["indices"].alias("term_indexes"),
            counts["values"].cast("array<bigint>").alias("term_counts"),
            features["values"].alias("weights"),
        )

    def long_form(self, documents: DataFrame, key: str = "doc_id") -> DataFrame:
        """Return one row per vocabulary ``term`` in each document, with its ``term_count`` and ``weight``."""
        entries = inline(arrays_zip("term_indexes", "term_counts", "weights"))
        # Safe to broadcast: at most max_terms rows, regardless of corpus size.
        term_lookup = broadcast(
            self.table(documents.sparkSession).select("term_index", "term")
        )
        return (
            self.sparse_rows(documents)
            .select(key, entries.alias("term_index", "term_count", "weight"))
            .join(term_lookup, "term_index")
            .select(key, "term", "term_count", "weight")
        )

    def _counter(self, spark: SparkSession) -> CountVectorizerModel:
        # Send one string, as from_vocabulary makes a JVM call per term. Terms never contain spaces.
        java_terms = spark._jvm.java.util.regex.Pattern.compile(" ").split(
            " ".join(self.terms)
        )
        vectorizer = CountVectorizerModel(
            spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
        )
        return vectorizer.setInputCol("_tokens").setOutputCol("counts")


def scale_vectors(
    df: DataFrame, input_col: str, factors: Sequence[float], output_col: str
) -> DataFrame:
    """Add ``output_col``, the element-wise product of the vectors in ``input_col`` and ``factors``."""
    # Vectors cannot have size 0, so an empty vocabulary gets a single unused dimension.
    scaling_vector = Vectors.dense(factors if len(factors) else [0.0])
    return ElementwiseProduct(
        scalingVec=scaling_vector, inputCol=input_col, outputCol=output_col
    ).transform(df)

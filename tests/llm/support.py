"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.llm.tables import SCHEMAS
from footfall.sources.tables import create_local_df

# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "_work",
    "row",
    "group",
    "count",
    "start",
    "words",
    "lines",
    "hits",
    "item_ids",
    "repeats",
    "fingerprint",
    "n_words",
    "N_HIT",
    "score",
    "kept",
    "toxic",
    "draw",
    "blocks",
    "prompt",
    "deleted_lines",
    "lang_pred",
    "a.b",
)


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        make_document_row(901, None),
        make_document_row(902, "", lang=None),
        make_document_row(903, " \t\r\n\x0b\x0c ", source=None),
        make_document_row(904, "İstanbul Kelvin K naïve café 漢字 😀 \x00 \x1c"),
        make_document_row(
            905,
            "\n".join(
                random_text(9_000 + line_number, 100) for line_number in range(250)
            ),
        ),
        *[make_document_row(906, random_text(906, 70))] * 2,
        make_document_row(907, random_text(907, 70)),
        make_document_row(907, random_text(908, 70), lang=None, source=None),
        make_document_row(None, random_text(906, 70)),
        make_document_row(None, None, None, None),
        make_document_row(-(2**63), random_text(909, 70)),
        make_document_row(2**63 - 1, random_text(909, 70)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with up to two partitions and ``CLASHING_COLUMNS`` appended."""
    return with_clashing_columns(
        create_local_df(spark, rows, SCHEMAS["documents"]).coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))

"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. The join
follows PPJoin (Xiao, Wang, Lin and Yu, 2008): words are ordered by ascending corpus frequency, and
the prefix, length and positional filters prune only pairs that cannot match.

Implemented entirely with Spark SQL expressions. Texts are read once and never shuffled.
"""

import json
import math
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from re import findall

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    from_json,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from footfall.functions.evaluation import optimizer_barrier
from footfall.llm.frames import document_key, let, stored, text_or_empty

CONTAINMENT_THRESHOLD = 0.85

# Licence names that label a document whenever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Lines from the standard notices of common licences, and the usual ways to cite them.
TEMPLATES = {
    "agpl": (
        "Licensed under the GNU Affero General Public License",
        "it under the terms of the GNU Affero General Public License as published by",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without",
        "Use of this source code is governed by a BSD-style",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": (
        "Licensed under CC BY",
        "Licensed under a Creative Commons Attribution License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights",
    ),
    "gpl": (
        "Licensed under the GNU General Public License",
        "it under the terms of the GNU General Public License as published by",
        "SPDX-License-Identifier: GPL",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License",
        "it under the terms of the GNU Lesser General Public License as published by",
    ),
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_TYPE = "array<struct<rank: int, template_at: int, label: string, template: array<int>, needed: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
    block_separator: str = "\n",
) -> DataFrame:
    """Return one row per document with the licences it mentions.

    A-Z is lower-cased, and a word is a run of letters, digits and non-ASCII characters. Text is split
    into blocks on ``block_separator``, a regex that must not match inside a word.

    Returns:
        ``doc_id`` and ``n_words``. ``n_base`` counts occurrences of ``PHRASES``, ``first_word`` and
        ``last_word`` are their first and last start positions (null if none), and ``base_labels``
        holds their labels. ``matches`` lists every ``block`` and template pair that meets the
        ``containment`` threshold, and ``score`` is their highest containment, or 0. ``labels`` is
        the union of the base labels and the match labels, excluding matches where another template
        fits the same words of the block better. Tied templates are all kept. Null and duplicate
        ids are passed through.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    word_sets = [
        (label, words)
        for label, notices in templates.items()
        for notice in notices
        if (words := set(findall(_WORD_PATTERN, notice.translate(_LOWER_CASE))))
    ]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    tokenized = stored(_tokenize_documents(docs, vocabulary, block_separator))
    blocks = tokenized.select("key", posexplode("blocks").alias("block", "words"))
    doc_matches = _aggregate_matches(
        _similarity_join(
            blocks, word_sets, _rank_words(blocks, vocabulary), containment
        )
    )

    positions = col("phrases.at")
    matches = coalesce("matches", array())
    base_labels = array_distinct("phrases.label")
    return tokenized.join(doc_matches, "key", "left").select(
        "key.doc_id",
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        sort_array(base_labels).alias("base_labels"),
        sort_array(array_union(base_labels, coalesce("labels", array()))).alias(
            "labels"
        ),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
        matches.alias("matches"),
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: list[str], block_separator: str
) -> DataFrame:
    """Return each document's word count, phrase matches and distinct vocabulary words per block."""
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    blocks = transform(
        split(lowered, block_separator),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return docs.select(document_key().alias("key"), blocks.alias("blocks")).select(
        "key",
        size(flatten("blocks")).cast("bigint").alias("n_words"),
        let(flatten("blocks"), _find_phrases).alias("phrases"),
        transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_phrases(words: Column) -> Column:
    """Return the ``label`` and starting word index (``at``) of each phrase occurrence."""

    def find_occurrences(text: Column, phrase: str, label: str) -> Column:
        def match_at(_: Column, pos: Column) -> Column:
            starts_here = F.slice(words, pos + 1, len(phrase.split())) == lit(
                phrase.split()
            )
            return when(
                starts_here,
                struct(lit(label).alias("label"), pos.cast("bigint").alias("at")),
            )

        return when(
            text.contains(phrase), array_compact(transform(words, match_at))
        ).otherwise(array())

    return let(
        concat_ws(" ", words),
        lambda text: concat(*(find_occurrences(text, *p) for p in PHRASES.items())),
    )


def _rank_words(blocks: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank template words by ascending block frequency. Only their counts are collected to the driver."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word, 0))
        )
    }


def _similarity_join(
    blocks: DataFrame,
    word_sets: list[tuple[str, set[str]]],
    ranks: dict[str, int],
    containment: float,
) -> DataFrame:
    """Return each matching block and template pair once, with the ranks of the ``shared`` words."""
    # Prefix filter: a block with none of a template's rarest words cannot reach the minimum overlap.
    prefixes = []
    for label, words in word_sets:
        template = sorted(ranks[word] for word in words)
        min_overlap = math.ceil(Fraction(str(containment)) * len(template))
        prefixes += [
            {
                "rank": rank,
                "template_at": pos,
                "label": label,
                "template": template,
                "needed": min_overlap,
            }
            for pos, rank in enumerate(template[: len(template) - min_overlap + 1])
        ]
    index = blocks.sparkSession.tvf.inline(
        from_json(lit(json.dumps(prefixes)), _INDEX_TYPE)
    )
    indexed_ranks = {entry["rank"] for entry in prefixes}
    prefix_words = [word for word, rank in ranks.items() if rank in indexed_ranks]

    rank_map = from_json(lit(json.dumps(ranks)), "map<string, int>")
    probes = (
        blocks.filter(exists("words", lambda word: word.isin(prefix_words)))
        .withColumn(
            "ranks",
            optimizer_barrier(
                sort_array(transform("words", lambda word: rank_map[word]))
            ),
        )
        .select("key", "block", "ranks", posexplode("ranks").alias("block_at", "rank"))
    )
    length_filter = size("ranks") >= col("needed")
    max_overlap = least(
        size("ranks") - col("block_at"), size("template") - col("template_at")
    )
    # Verify each pair only at its rarest shared word to avoid a deduplication shuffle.
    verified = (array_min("shared") == col("rank")) & (size("shared") >= col("needed"))
    return (
        probes.join(broadcast(index), "rank")
        .filter(length_filter & (max_overlap >= col("needed")))
        .withColumn("shared", array_intersect("ranks", "template"))
        .filter(verified)
        .select(
            "key",
            "block",
            "label",
            "shared",
            (size("shared") / size("template")).alias("containment"),
        )
    )


def _aggregate_matches(pairs: DataFrame) -> DataFrame:
    """Return each matched document's ``matches`` and the ``labels`` of its non-dominated matches."""

    def is_dominated(match: Column) -> Column:
        def sort_key(item: Column) -> Column:
            return struct(
                size(item["shared"]).alias("words"),
                item["containment"].alias("containment"),
            )

        def dominates(other: Column) -> Column:
            return (size(array_except(match["shared"], other["shared"])) == 0) & (
                sort_key(other) > sort_key(match)
            )

        return exists("found", dominates)

    best_labels = F.filter("found", lambda match: ~is_dominated(match))["label"]
    matches = transform("found", lambda match: match.dropFields("shared"))
    return (
        pairs.groupBy("key", "block")
        .agg(
            collect_set(struct("block", "label", "containment", "shared")).alias(
                "found"
            )
        )
        .groupBy("key")
        .agg(
            flatten(collect_set(best_labels)).alias("labels"),
            sort_array(flatten(collect_list(matches))).alias("matches"),
        )
    )

"""License scans: named licenses, and passages that restate a license notice.

Two searches run over every whole text.  The first finds the places where a
license is named.  The second is an exact containment join between a list of
notices and all windows of as many words as the notice has, wherever lines
break.  The words of the notices are ordered by how often they occur, rarest
first.  A window can only contain enough of a notice if it holds one of the
notice's few rarest words (prefix filter), so windows are laid only around
those, and verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.session import land

#: License names as words in a row, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that license a text without naming the license as above.
NOTICES = {
    "all-rights-reserved": ["all rights reserved", "no part of this publication may be reproduced or transmitted in any form without permission"],
    "apache": ["licensed under the apache license version 2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "agpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"],
    "cc-by": ["this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc-by-nc-nd": ["licensed under cc by nc nd 4.0", "this work is licensed under a creative commons attribution noncommercial noderivatives 4.0 international license"],
    "cc-by-nc-sa": ["licensed under cc by nc sa 4.0", "this work is licensed under a creative commons attribution noncommercial sharealike 4.0 international license"],
    "cc-by-nd": ["licensed under cc by nd 4.0", "this work is licensed under a creative commons attribution noderivatives 4.0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"],
    "gpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "public-domain": ["this work has been released into the public domain"],
}

#: Words that tell related licenses apart, however alike their notices are otherwise.
TELLING = ["affero", "lesser", "nc", "nd", "noderivatives", "noncommercial", "sa", "sharealike"]

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _phrase_pattern(phrases) -> str:
    """Any of the phrases, in whole words and any case of A to Z."""
    either = "|".join(f"{_GAP}+".join(p.split()) for p in sorted(phrases))
    return f"(?i)(?<!{_WORD})(?:{either})(?!{_WORD})"


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES, text_col: str = "text") -> DataFrame:
    """``docs`` with the places where license names stand.

    Adds ``n_words``, ``n_base`` (places), ``first_word`` and ``last_word``
    (the first and last of these places, in words from 0; null without any)
    and ``base_labels`` (an array, sorted).  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = _phrase_pattern(phrases)
    labels = [F.when(text.rlike(_phrase_pattern([p for p, own in phrases.items() if own == label])), F.lit(label)) for label in sorted(set(phrases.values()))]
    before_first = F.split(text, named, 2)[0]
    before_last = F.regexp_extract(text, f"(?s)^(.*){named}", 1)
    return (docs.withColumn("n_words", _count(text, f"{_WORD}+"))
            .withColumn("_named", text.rlike(named))
            .withColumn("n_base", F.when(F.col("_named"), _count(text, named)).otherwise(F.lit(0)).cast("long"))
            .withColumn("first_word", F.when(F.col("_named"), _count(before_first, f"{_WORD}+")))
            .withColumn("last_word", F.when(F.col("_named"), _count(before_last, f"{_WORD}+")))
            .withColumn("base_labels", F.when(F.col("_named"), F.array_compact(F.array(*labels))).otherwise(F.array().cast("array<string>")))
            .drop("_named"))


def match_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, threshold: float = 0.8, telling: list[str] = TELLING,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with a passage that holds at least ``threshold`` of a notice's distinct words.

    A passage has as many words as the notice.  Of the words in ``telling``,
    it must hold those of the notice and no others, also where the notice may
    go on outside the passage.  Columns: the id column,
    ``label`` and ``containment`` (the largest share of a notice's words).
    Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    running = [(label, notice.lower().replace(".", " ").split()) for label, own in sorted(notices.items()) for notice in own]
    vocabulary = sorted({w for _, words in running for w in words} | set(telling))
    longest = max(len(words) for _, words in running)
    reach = longest + max(len(words) - math.ceil(threshold * len(set(words)) - 1e-9) for _, words in running)

    # Only words of notices can be shared, so the others need not be kept.
    words = F.regexp_extract_all(F.lower(text_col), F.lit(f"({_WORD}+)"), F.lit(1))
    placed = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x["word"].isin(vocabulary))
    held = land(docs.select(F.col(id_col).alias("_id"), placed.alias("_held")).filter(F.size("_held") > 0), "notice-words")

    frequency = {r[0]: r[1] for r in held.select(F.explode("_held.word").alias("w")).groupBy("w").count().collect()}  # no more than the notices' words
    index = []
    for label, words in running:
        own = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(threshold * len(own) - 1e-9)
        index += [(w, label, own, needed, len(words)) for w in own[: len(own) - needed + 1]]
    rare = sorted({row[0] for row in index})
    prefixes = F.broadcast(spark.createDataFrame(index, "_rare string, label string, _own array<string>, _needed int, _length int"))

    # Around each rare word, as many kept words as the longest window can reach.
    anchors = F.filter(F.transform("_held", lambda x, i: F.struct(i.alias("i"), x["at"].alias("at"), x["word"].alias("word"))), lambda x: x["word"].isin(rare))
    around = F.transform(anchors, lambda x: F.struct(
        x["at"].alias("at"), x["word"].alias("word"), F.slice("_held", F.greatest(x["i"] - reach + 2, F.lit(1)), 2 * reach - 1).alias("near")))
    laid = held.select("_id", F.explode(around).alias("_x")).select("_id", F.col("_x.at").alias("_at"), F.col("_x.word").alias("_rare"), F.col("_x.near").alias("_near"))
    near = F.filter("_near", lambda x: (F.abs(x["at"] - F.col("_at")) < F.col("_length")) & F.array_contains("_own", x["word"]))
    tells = F.filter("_near", lambda x: x["word"].isin(telling)) if telling else F.slice("_near", 1, 0)
    pairs = laid.join(prefixes, "_rare").withColumn("_tells", tells).withColumn("_near", near).filter(F.size(F.array_distinct("_near.word")) >= F.col("_needed"))
    own_tells = F.array_sort(F.array_intersect("_own", F.array(*map(F.lit, telling)).cast("array<string>")))
    outside = F.col("_length") - F.col("_needed")  # words of the notice that may stand before or after the window

    def shared_from(start: Column) -> Column:
        first, end = start["at"], start["at"] + F.col("_length")
        told = F.filter("_tells", lambda x: (x["at"] >= first - outside) & (x["at"] < end + outside))
        inside = F.filter("_near", lambda x: (x["at"] >= first) & (x["at"] < end))
        same = F.array_sort(F.array_distinct(F.transform(told, lambda x: x["word"]))) == own_tells
        return F.when(same, F.size(F.array_distinct(F.transform(inside, lambda x: x["word"])))).otherwise(0)

    # The best window starts with a word of the notice.
    shared = F.array_max(F.transform("_near", shared_from))
    return (pairs.withColumn("_shared", shared).filter("_shared >= _needed")
            .groupBy(F.col("_id").alias(id_col), "label").agg(F.max(F.col("_shared") / F.size("_own")).alias("containment")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses of every document, by name and by notice.

    Returns the id column, the columns of ``find_phrases`` and ``labels``
    (an array, sorted) with the ``score`` of the surest: 1 for a license
    that is named, the best containment for a notice, 0 without labels.
    Rows that repeat an id share the labels of all its texts' notices.
    """
    found = match_notices(docs, notices, threshold, id_col=id_col, text_col=text_col).groupBy(id_col).agg(
        F.collect_set("label").alias("_labels"), F.max("containment").alias("_best"))
    named = find_phrases(docs.select(id_col, text_col), phrases, text_col).drop(text_col)
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("_labels", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("_best", F.lit(0.0)))
    return named.join(found, id_col, "left").withColumn("labels", labels).withColumn("score", score).drop("_labels", "_best")

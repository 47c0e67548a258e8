"""License notices in texts, by MinHash bands over overlapping windows.

Each license has several templates: its text or the opening of it, the header that its files carry, and the
usual one-line forms. A template of ``t`` word shingles is looked for in windows of ``2 t`` shingles that start
every ``t`` shingles, so one window always holds all of it. Each window has ``BANDS`` MinHash values; a template
is retrieved when one of its own values agrees. A template with four fifths of its shingles in a window has a
resemblance of at least 4/11 to it, so a band agrees with a probability of 1 - (7/11)^16, over 99.9 %. Retrieved
templates are then checked exactly: the share of their shingles that the window holds.

Few texts hold any notice. A few telling words are chosen so that too few shingles of any template lack them for
a match; texts without such a word are left out without losing a match. Shingles of no template are dropped from
the others before windows are cut.
"""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import runs

SHINGLE = 5
BANDS = 16
CONTAINED = 0.8
# Public license notices as their authors word them, by SPDX identifier where there is one. Licenses that differ in a
# few words are told apart by short passages around these words. The opening that all BSD licenses share is "BSD".
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "Licensed under the terms of the MIT License",
        "Use of this source code is governed by an MIT-style license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0",
        "Licensed under the Apache 2.0 License",
        "Released under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "Released under the Apache 2.0 License",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
        " TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL v3",
        "under the GNU General Public License, version 3",
        "Licensed under the GPLv3 license",
        "Released under the GPL v3",
        "Licensed under the GNU GPL v3",
        "Licensed under the GNU General Public License v3.0",
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "The GNU General Public License is a free, copyleft",
    ),
    "GPL-2.0": (
        "Licensed under the GPL v2",
        "Licensed under the GPLv2 license",
        "Released under the GPL v2",
        "Licensed under the GNU GPL v2",
        "Licensed under the GNU General Public License v2.0",
        "under the GNU General Public License, version 2",
        "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "LGPL-3.0": (
        "Licensed under the LGPL v3",
        "the GNU Lesser General Public License, version 3",
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ),
    "LGPL-2.1": (
        "Licensed under the LGPL v2.1",
        "the GNU Lesser General Public License, version 2.1",
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ),
    "LGPL-2.0": (
        "terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License",
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    ),
    "AGPL-3.0": (
        "Licensed under the AGPL v3",
        "Licensed under the GNU Affero General Public License, version 3",
        "terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": (
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Licensed under CC0 1.0 Universal",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "Licensed under the BSD License",
        "Released under the BSD License",
        "Use of this source code is governed by a BSD-style license",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "names of its contributors may be used to endorse or promote products",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights-reserved": (
        "No part of this publication may be reproduced without permission. All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced",
        "All rights reserved. No part of this book may be reproduced",
    ),
}
# Words too common to tell a notice from other text.
COMMON = {"a", "all", "and", "any", "are", "as", "be", "book", "by", "code", "conditions", "following", "for", "form", "free", "general",
          "in", "is", "january", "june", "may", "no", "of", "or", "part", "provided", "public", "software", "source", "terms", "the",
          "this", "to", "under", "use", "used", "version", "with", "without", "work"}


def plain_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def word_runs(text: str, shingle: int = SHINGLE) -> list[tuple[str, ...]]:
    words = plain_words(text)
    return [tuple(words[i:i + shingle]) for i in range(len(words) - shingle + 1)]


def telling_words(templates: list[str], shingle: int = SHINGLE, contained: float = CONTAINED) -> list[str]:
    """A few words of which every text that holds a share of ``contained`` of a template's shingles has one."""
    open_ = [set(word_runs(text, shingle)) for text in templates]
    enough = [contained * len(own) for own in open_]  # so many shingles without a telling word could still match
    chosen = []
    while any(len(own) >= most for own, most in zip(open_, enough)):
        missing = [run for own, most in zip(open_, enough) if len(own) >= most for run in own]
        covers = Counter(word for run in missing for word in set(run) if word not in COMMON and not word.isdigit())
        if not covers:
            raise ValueError(f"nothing but common words in: {' '.join(min(missing))}")
        best = max(covers, key=lambda word: (covers[word], len(word), word))
        chosen.append(best)
        open_ = [{run for run in own if best not in run} for own in open_]
    return sorted(chosen)


def _hash(run: tuple[str, ...]) -> int:
    """What Spark's ``xxhash64`` gives for the words of a run."""
    value = 42
    for word in run:
        value = xxhash.xxh64_intdigest(word.encode(), value)
    return value - (1 << 64) if value >> 63 else value


def _minhash(shingles: Column) -> Column:
    """A value per band: the least of the shingles' hashes under that band's seed."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda value: F.xxhash64(value, F.lit(band))))

    return F.array(*[least(band) for band in range(BANDS)])


def _shingles(words: Column, known: list[int], shingle: int) -> Column:
    """A hash per run of ``shingle`` words; null for runs whose hash is not ``known``."""
    def one(at: Column) -> Column:
        value = F.xxhash64(*[F.get(words, at + k) for k in range(shingle)])
        return F.when(value.isin(known), value)

    return runs(words, shingle, one)


def _with_size(size: int):
    return lambda at: F.struct(at.alias("word"), F.lit(size).alias("size"))


def find_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", shingle: int = SHINGLE, contained: float = CONTAINED) -> DataFrame:
    """``doc_id, license, containment, word`` for every license of which a whole text holds a template, by its best one.

    Of templates held equally well the longest counts. ``word`` is where its window starts (from 0). Case and marks between words don't count. Null and empty texts
    hold nothing; rows that repeat an id count as one document; other columns are ignored. Every template must
    have at least ``shingle`` words.
    """
    notices = NOTICES if notices is None else notices
    templates = [(name, text) for name, texts in notices.items() for text in texts]
    short = [text for _, text in templates if not word_runs(text, shingle)]
    if short:
        raise ValueError(f"notices of fewer than {shingle} words: {short}")
    telling = telling_words([text for _, text in templates], shingle, contained)
    # A window's size follows the length of a template, repeated shingles included.
    hashed = [(name, [_hash(run) for run in word_runs(text, shingle)]) for name, text in templates]
    known = (docs.sparkSession.createDataFrame([(name, sorted(set(own)), len(own)) for name, own in hashed],
                                               "license string, notice array<long>, size int")
             .select("license", "notice", "size", F.posexplode(_minhash(F.col("notice"))).alias("band", "value")))
    sizes = sorted({len(own) for _, own in hashed})

    words = F.split(F.trim(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}]+", " ")), " ")
    shingled = (docs.select(F.col(id_col).alias("id"), text_col)
                .filter(F.col(text_col).rlike(rf"(?iu)(?<![\p{{L}}\p{{N}}])({'|'.join(telling)})(?![\p{{L}}\p{{N}}])"))
                .select("id", words.alias("words"))
                .select("id", _shingles(F.col("words"), sorted({value for _, own in hashed for value in own}), shingle).alias("shingles")))
    places = F.concat(*[F.transform(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(size)),
                                    _with_size(size)) for size in sizes])
    # The outer form keeps Spark from filtering on the windows first, which would split each text once per word.
    windows = (shingled.select("id", "shingles", F.inline_outer(F.when(F.size("shingles") > 0, places)))
               .select("id", "word", "size", F.array_distinct(F.array_compact(
                   F.slice("shingles", F.col("word") + 1, 2 * F.col("size")))).alias("window")))
    banded = (windows.filter(F.size("window") > 0)
              .select("id", "word", "size", "window", F.posexplode(_minhash(F.col("window"))).alias("band", "value")))
    share = F.size(F.array_intersect("window", "notice")) / F.size("notice")
    return (banded.join(F.broadcast(known), ["size", "band", "value"])  # one row per template and band
            .withColumn("containment", share).filter(F.col("containment") >= contained)
            .groupBy("id", "license").agg(F.max(F.struct("containment", "size", (-F.col("word")).alias("back"))).alias("best"))
            .select(F.col("id").alias(id_col), "license", F.col("best.containment").alias("containment"),
                    (-F.col("best.back")).alias("word")))

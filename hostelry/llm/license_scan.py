"""Licence notices inside documents.

A notice is compared with windows of a text that are as long as the notice
and overlap by three quarters.  Windows and notices are described by the
smallest hashes of their word shingles, one hash function to a band.  A
window around a notice has over half of its shingles in common with it, so
with 16 bands fewer than one notice in a hundred thousand shares none.
Windows that share a band are then checked shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import saved

# Short notices by which works are commonly put under a licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Standard headers, grants and references, several to a licence.  Each is short enough that another
# version or a related licence, which differs in a word, has less than 80 percent in common with it.
_GNU = "under the terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the License"
_GNU_ONLY = "under the terms of the GNU {0} version {1} as published by the Free Software Foundation"
HEADERS = {
    "GPL-2.0": [_GNU.format("General Public License", "2"), _GNU_ONLY.format("General Public License", "2")],
    "GPL-3.0": [_GNU.format("General Public License", "3"), _GNU_ONLY.format("General Public License", "3")],
    "LGPL-2.1": [_GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", "3"),
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": [_GNU.format("Affero General Public License", "3")],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": ["Licensed under the MIT License", "This project is licensed under the MIT License"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["CC0 1.0 Universal (CC0 1.0) Public Domain Dedication", "Creative Commons CC0 1.0 Universal",
                "creativecommons.org/publicdomain/zero/1.0"],
} | {f"CC-{kind}-4.0": [f"Licensed under CC {kind} 4.0", f"creativecommons.org/licenses/{kind.lower()}/4.0",
                        f"Creative Commons {name} 4.0 International"]
     for kind, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                        "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
TEMPLATES = [*NOTICES.items(), *((name, text) for name, texts in HEADERS.items() for text in texts)]
_SPLIT = r"filter(split(lower({0}), '[^0-9a-z\\x{{80}}-\\x{{10FFFF}}]+'), w -> w != '')"
_SHINGLES = """transform(sequence(0, greatest(size(words) - {0}, 0)), i -> xxhash64(slice(words, i + 1, {0})))"""
_BANDS = "transform(sequence(1, {0}), b -> struct(b AS band, array_min(transform(shingles, x -> xxhash64(x, b))) AS least))"


def scan_licenses(documents: DataFrame, notices: Iterable[tuple[str, str]] = TEMPLATES, shingle: int = 5,
                  percent: int = 80, bands: int = 16) -> DataFrame:
    """``(doc_id, license, word, percent)``: every document and licence with
    a notice (``notices`` may give several to a licence) of which one window holds ``percent`` of the notice's shingles or more, with
    the window's first word and share where that share is highest (the
    earliest, if several).  Words are lower-cased letters and digits.  Texts
    without words, empty and NULL texts match nothing."""
    spark = documents.sparkSession
    known = (spark.createDataFrame(list(notices), "license string, notice string")
             .withColumn("words", F.expr(_SPLIT.format("notice"))).where("size(words) > 0")
             .withColumn("shingles", F.array_distinct(F.expr(_SHINGLES.format(shingle))))
             .select("license", "shingles", F.size("shingles").alias("length")))
    known = saved(known, "notices")
    # As many values as the given notices have shingles.
    lengths = known.groupBy("length").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("own"))
    all_shingles = lengths.select(F.array_distinct(F.flatten(F.collect_list("own"))).alias("any"),
                                  F.collect_list(F.struct("length", "own")).alias("lengths"))
    texts = (documents.where(F.length("text") > 0).select("doc_id", F.expr(_SPLIT.format("text")).alias("words"))
             .where("size(words) > 0").select("doc_id", F.expr(_SHINGLES.format(shingle)).alias("shingles"))
             .join(F.broadcast(all_shingles), F.arrays_overlap("shingles", "any")))
    windows = (saved(texts.select("doc_id", "shingles", F.explode(F.expr("filter(lengths, l -> arrays_overlap(l.own, shingles))")).alias("l"))
                     .select("doc_id", "shingles", "l.length",
                             F.expr("filter(sequence(0, size(shingles) - 1), i -> array_contains(l.own, shingles[i]))").alias("at")), "texts")
               .withColumn("step", F.expr("greatest(1, length div 4)"))
               .withColumn("start", F.explode(F.expr("""array_distinct(flatten(transform(at, p ->
                   sequence(greatest(0, (p - length) div step * step), p div step * step, step))))""")))
               .select("doc_id", "length", "start", F.expr("slice(shingles, start + 1, length + step - 1)").alias("shingles")))
    described = windows.select("*", F.explode(F.expr(_BANDS.format(bands))).alias("b")).select("*", "b.*").drop("b")
    notice_bands = (known.select("license", "length", "shingles", F.explode(F.expr(_BANDS.format(bands))).alias("b"))
                    .select("license", "length", F.col("shingles").alias("notice"), "b.*"))
    share = (100 * F.size(F.array_intersect("shingles", "notice")) / F.col("length")).alias("percent")
    found = described.join(notice_bands, ["length", "band", "least"]).select("doc_id", "license", "start", share)
    best = F.max(F.struct("percent", (-F.col("start")).alias("start")))
    return (found.where(F.col("percent") >= percent).groupBy("doc_id", "license").agg(best.alias("best"))
            .select("doc_id", "license", (-F.col("best.start")).alias("word"), F.col("best.percent").alias("percent")))

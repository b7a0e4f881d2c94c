"""License notices in texts, retrieved by MinHash bands and verified by their shingles."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import keep

SHINGLE = 5

#: Bands of one MinHash each.  A window that shares only 19% of its shingles with a
#: template, the least for a match, still meets it in 999 cases of 1000.
BANDS = 34

#: Names by which notices refer to licenses.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "AGPL-3.0 License", "AGPLv3 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "GPL-1.0": ["GNU General Public License version 1"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GPL-2.0 License", "GPLv2 License"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GPL-3.0 License", "GPLv3 License"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1 License", "LGPLv2.1 License"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0 License", "LGPLv3 License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0 License"],
}

#: What stands before the name.
PHRASES = ["licensed under the", "released under the", "distributed under the", "available under the", "published under the", "provided under the", "covered by the", "under the terms of the"]

#: Headers of files under the GNU licenses: the license's name there and its version.
GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}

#: Wording of further notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("MIT", "Released under the MIT License"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
]


#: Conditions of the Creative Commons licenses and how their names spell them out.
CONDITIONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Versions of the Creative Commons licenses and what their names add.
VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def creative_commons() -> list[tuple[str, str]]:
    """Links to the Creative Commons licenses, their full names and their short ones."""
    return [
        (f"CC-{short}-{version}", text)
        for short, name in CONDITIONS.items() for version, scope in VERSIONS.items()
        for text in (f"creativecommons.org/licenses/{short}/{version}", f"Creative Commons {name} {version} {scope}", f"Creative Commons {name} {version} License", f"licensed under CC {short} {version}")
    ]


def standard_templates() -> list[tuple[str, str]]:
    """License and wording of common notices, file headers, SPDX tags and whole license texts."""
    texts = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    # The Affero license has the general license's wording under its own name, but for a preamble and a section.
    affero = [("AGPL-3.0", re.sub("GNU General", "GNU Affero General", text, flags=re.IGNORECASE)) for license, text in texts if license == "GPL-3.0"]
    texts += affero
    named = [(license, f"{phrase} {name}") for license, names in NAMES.items() for name in names for phrase in PHRASES]
    headers = [
        (license, f"redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, {either}version {version} of the License")
        for license, (name, version) in GNU.items() for either in ("either ", "")
    ]
    tags = [(license, f"SPDX-License-Identifier: {license}") for license in sorted({x for x, _ in [*texts, *named, *headers, *creative_commons(), *NOTICES]})]
    either = [(license, f"SPDX-License-Identifier: {pair}") for pair in ("MIT OR Apache-2.0", "Apache-2.0 OR MIT") for license in ("MIT", "Apache-2.0")]
    return [*NOTICES, *creative_commons(), *named, *headers, *tags, *either, *texts]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are lower-cased letters and digits.

    An SPDX tag counts as four words, so that it makes a run with the shortest name.
    """
    tagged = F.replace(F.lower(text), F.lit("spdx-license-identifier:"), F.lit("spdx license identifier is "))
    words = F.filter(F.split(tagged, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The outer transform keeps the words once instead of splitting them again for each shingle.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
    ).otherwise(F.array().cast("array<bigint>"))))


def bands(held: Column) -> Column:
    """The smallest of a set of hashes under each of the band's permutations."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(held, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*[F.struct(F.lit(b).alias("band"), least(b).alias("least")) for b in range(BANDS)])


def telling(known: DataFrame, containment: float) -> DataFrame:
    """For each template (``number``) the shingles that tell it from similar ones of other licenses.

    ``own`` has an array for each such template.  Only those are listed that differ by so
    little that a text of one could pass for the other.
    """
    single = known.select("number", "license", F.size("wanted").alias("n"), F.explode("wanted").alias("shingle"))
    other = single.select(F.col("number").alias("rival"), F.col("license").alias("its"), "shingle")
    shared = single.join(other, "shingle").where("license <> its").groupBy("number", "rival", "n").agg(F.collect_list("shingle").alias("shared"))
    close = shared.where(F.col("n") - F.size("shared") <= 2 * (1 - containment) * F.col("n")).join(known.select("number", "wanted"), "number")
    return close.groupBy("number").agg(F.collect_list(F.array_except("wanted", "shared")).alias("own"))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """License templates that documents contain.

    ``templates`` has ``license`` and ``text``, of five words at least; a license may have
    several.  Templates are put into classes by length, each up to twice as long as the
    one before.  For each class, overlapping windows twice as long as its templates cover
    each text, so every notice lies whole in one that it fills to a good part.  A window
    is described by its shingles that occur in some template of the class; the others
    can't tell templates apart.  MinHash bands retrieve the templates that may match, and
    one is reported where the window holds ``containment`` of its shingles, and half of
    those that tell it from each similar license, such as another version.

    Returns ``id``, ``license``, ``word`` (where its first match begins) and ``contained``
    (the best share found), one row for each document row and license.
    Null, empty and shorter texts match nothing.  Repeated rows are each reported; an
    empty table on either side gives an empty result.
    """
    cut = templates.select("license", shingles(F.col("text")).alias("run")).where(F.size("run") > 0)
    stride = F.pow(F.lit(2), F.ceil(F.log2(F.size("run")))).cast("int")
    known = keep(cut.select(F.monotonically_increasing_id().alias("number"), "license", stride.alias("stride"), F.array_distinct("run").alias("wanted")), "templates")
    least = known.groupBy("stride").agg(F.min(F.size("wanted")).alias("fewest"))
    vocabulary = keep(known.select("stride", F.explode("wanted").alias("shingle")).distinct().join(least, "stride"), "vocabulary")  # stored, so that Spark knows its size when it chooses the join
    text = F.col(f"`{text_col}`").cast("string")
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    placed = numbered.select("number", "id", F.posexplode(shingles(F.col("text"))).alias("word", "shingle"))
    window = F.floor(F.col("word") / F.col("stride"))
    windows = (
        placed.join(vocabulary, "shingle")
        .select("number", "id", "stride", "fewest", F.struct("word", "shingle").alias("place"), F.explode(F.array(window - 1, window)).alias("window"))
        .groupBy("number", "id", "stride", "fewest", "window")
        .agg(F.array_sort(F.collect_list("place")).alias("places"))  # two strides at most
        .where(F.size("places") >= containment * F.col("fewest"))
        .withColumn("held", F.col("places.shingle"))
    )
    asked = known.join(telling(known, containment), "number", "left").select("license", "stride", "wanted", "own", F.explode(bands(F.col("wanted"))).alias("key"))
    met = windows.select("*", F.explode(bands(F.col("held"))).alias("key")).join(asked, ["stride", "key"])
    found = met.withColumn("common", F.array_intersect("held", "wanted")).withColumn("contained", F.size("common") / F.size("wanted"))
    told = F.coalesce(F.forall("own", lambda x: 2 * F.size(F.array_intersect(x, F.col("common"))) >= F.size(x)), F.lit(True))
    begin = F.get("places", F.array_position("held", F.get("common", F.lit(0))).cast("int") - 1)["word"]
    return (
        found.where((F.col("contained") >= containment) & told)
        .groupBy("number", "id", "license")
        .agg(F.min(begin).alias("word"), F.max("contained").alias("contained"))
        .drop("number")
    )

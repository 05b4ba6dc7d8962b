"""Finding licences in texts: notices, file headers, full texts and SPDX lines, in DataFrame functions.

A text's words, lower-cased and without punctuation, give three-word shingles. A licence can stand anywhere in a long text,
so every template is looked for in overlapping windows of one and a half times its own length, one of which holds it whole.

MinHash bands retrieve the windows. A band is the template's least shingle under each of ``BAND_ROWS`` hash functions, and a
window is retrieved if it holds all of them for one of the ``BANDS``. The window's own least shingles do not matter, so the
words around a licence cannot hide it: a window that holds a share c of the template is missed with probability
(1 - c ** BAND_ROWS) ** BANDS, or one in 600,000 for 0.9, and never if it holds all.

Then the retrieved windows alone are read again, and a template counts if one of them holds at least ``CONTAINED`` of its
shingles. Licences often share most of their wording, so a template can also name a passage that tells it from its relatives
and must occur word for word.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.llm import bloom
from aidlens.session import cut_lineage

CONTAINED = 0.9
BANDS, BAND_ROWS = 8, 2

# Passages that must occur word for word, by SPDX identifier. Titles stand for full texts too.
PASSAGES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "BSD-2-Clause": ["provided with the distribution. THIS SOFTWARE IS PROVIDED"],
    "BSD-3-Clause": [f"provided with the distribution. {number}{clause}" for number in ("", "3. ", "c. ") for clause in (
        "Neither the name", "The name of the author may not be used", "The names of its contributors may not be used")],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "ISC": ["with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007",
                 "Remote Network Interaction; Use with the GNU General Public License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Attribution-ShareAlike 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "Attribution-NoDerivatives 4.0 International"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0 International"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives 4.0 International"],
    "all-rights-reserved": ["All rights reserved"],
}
# The file headers of the GNU licences: the version stands after the publisher or before it.
for _license, _name in (("GPL-2.0", "General"), ("GPL-3.0", "General"), ("LGPL-2.1", "Lesser General"), ("LGPL-3.0", "Lesser General"),
                        ("AGPL-3.0", "Affero General")):
    _version = _license.split("-")[1].removesuffix(".0")
    _published = "as published by the Free Software Foundation"
    PASSAGES[_license] += [f"GNU {_name} Public License {_published}, either version {_version} of the License",
                           f"GNU {_name} Public License {_published}, version {_version} of the License",
                           f"GNU {_name} Public License version {_version} {_published}"]

# Longer wording, of which a tenth may differ. "BSD" is the sentence that all BSD licences share.
WORDINGS = {
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
           "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
           "included in all copies or substantial portions of the Software.",
}
# What tells a full text from its relatives; the Affero licence repeats most of the GPL.
TELLING = {"GPL-3.0": "Use with the GNU Affero General Public License"}

_SPDX_LINE = r"SPDX-License-Identifier:\s*(\(*[A-Za-z0-9.+-]+\)*(?:\s+(?:AND|OR|WITH)\s+\(*[A-Za-z0-9.+-]+\)*)*)"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: (license, text, telling), where ``telling`` is null or must occur word for word."""
    rows = [(name, passage, passage) for name, passages in PASSAGES.items() for passage in passages]
    rows += [(name, text, None) for name, text in WORDINGS.items()]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        rows.append((path.stem, path.read_text("utf-8"), TELLING.get(path.stem)))
    return spark.createDataFrame(rows, "license string, text string, telling string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _phrase(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(3))))


def _bands(parts: DataFrame) -> DataFrame:
    """One row per shingle of a template's bands: template, step, band (its shingles) and shingle."""
    def least(function: int) -> Column:
        return F.array_min(F.transform("shingles", lambda x: F.struct(F.xxhash64(x, F.lit(function)).alias("hash"), x.alias("x"))))["x"]

    bands = [F.array_sort(F.array_distinct(F.array(*(least(band * BAND_ROWS + row) for row in range(BAND_ROWS))))) for band in range(BANDS)]
    rows = parts.select("template", "step", F.explode(F.array_distinct(F.array(*bands))).alias("band"))
    return rows.select("*", F.explode("band").alias("shingle"))


def _retrieve(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """The windows that may hold a template: doc_id, template, window (its number) and step (words between two windows)."""
    found = texts.select("doc_id", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    hits = found.join(F.broadcast(_bands(parts)), "shingle")
    last = F.floor(F.col("at") / F.col("step")).cast("int")
    windows = hits.select("doc_id", "template", "step", "band", "shingle", F.explode(F.sequence(F.greatest(last - 2, F.lit(0)), last)).alias("window"))
    whole = windows.groupBy("doc_id", "template", "step", "window", "band").agg(F.count_distinct("shingle").alias("n"))
    return whole.filter(F.col("n") == F.size("band")).select("doc_id", "template", "step", "window").distinct()


def _declared(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """The licences that SPDX lines name, without "only" and "or later", and written as the templates write them."""
    lines = docs.filter(F.contains("text", F.lit("SPDX-License-Identifier:")))
    lines = lines.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_SPDX_LINE), F.lit(1))).alias("line"))
    names = F.split(F.regexp_replace("line", r"\s+WITH\s+[^\s)]+|[()]", ""), r"\s+(?:AND|OR)\s+")
    names = lines.select("doc_id", F.explode(names).alias("name"))
    names = names.select("doc_id", F.regexp_replace("name", r"(?i)(-only|-or-later|\+)$", "").alias("name"))
    known = F.broadcast(templates.select("license", F.lower("license").alias("lower")).dropDuplicates(["lower"]))
    return names.join(known, F.lower("name") == F.col("lower"), "left").select(
        "doc_id", F.coalesce("license", "name").alias("license"), F.lit(1.0).alias("contained"))


def scan(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: doc_id, license, contained (the share of shingles found).

    ``templates`` (license, text, telling) is a hand-kept list, small enough to broadcast, with any number of rows per
    licence. Templates and texts with fewer than three words match nothing. SPDX lines count whatever licence they name, and
    case makes no difference between names.
    Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    parts = templates.select("license", F.xxhash64("license", "text", "telling").alias("template"), _words(F.col("text")).alias("words"),
                             F.when(F.col("telling").isNotNull(), _phrase(_words(F.col("telling")))).alias("telling"))
    parts = cut_lineage(parts.filter(F.size("words") > 2).select(
        "license", "template", "telling", F.ceil(F.size("words") / 2).cast("int").alias("step"), F.array_distinct(_shingles(F.col("words"))).alias("shingles")))

    retrieved = cut_lineage(_retrieve(texts, parts))
    windows = retrieved.groupBy("doc_id").agg(F.collect_list(F.struct("template", "step", "window")).alias("windows"))
    key, ids = F.xxhash64("doc_id"), retrieved.select("doc_id").distinct()
    size = bloom.word_count(ids.count())
    # Only texts with a retrieved window are shuffled to their windows.
    texts = bloom.test(texts, bloom.filter_of(ids.select(key), size), size, key, "held").filter("held").drop("held")
    windows = windows.withColumnRenamed("doc_id", "id")
    asked = texts.join(windows, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", F.explode(F.transform("windows", lambda w: F.struct(
        w["template"].alias("template"), F.slice("words", w["window"] * w["step"] + 1, w["step"] * 3).alias("words")))).alias("asked"))
    asked = asked.select("doc_id", "asked.*").join(F.broadcast(parts), "template")
    asked = asked.filter(F.col("telling").isNull() | F.contains(_phrase(F.col("words")), F.col("telling")))
    shares = asked.select("doc_id", "license", (F.size(F.array_intersect("shingles", _shingles(F.col("words")))) / F.size("shingles")).alias("contained"))
    rows = shares.filter(F.col("contained") >= CONTAINED).unionByName(_declared(docs, templates))
    found = rows.groupBy("doc_id", F.lower("license").alias("lower")).agg(F.max("license").alias("license"), F.max("contained").alias("contained"))
    return found.drop("lower")

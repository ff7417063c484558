"""Finds licence notices in documents by comparing their passages with licence templates.

A passage is a line or a paragraph (lines without a blank one between). Passages and templates are
multisets of word pairs; their Dice coefficient is twice the pairs in common over the pairs in both.
The sizes alone bound it, so a template is only compared with passages of a similar length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintmark.llm.frames import keyed, original_id, words

# Licence names with the notices and texts that declare them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-3.0": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "AGPL-3.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
}


def _pairs(column: str, wanted: Column) -> Column:
    """One row per pair of neighbouring words, by the place of the first, of the arrays that are wanted."""
    return F.explode(F.when(wanted, F.sequence(F.lit(0), F.size(column) - 2))).alias("i")


def _pair_hash() -> Column:
    return F.xxhash64(F.col("w")[F.col("i")], F.col("w")[F.col("i") + 1]).alias("pair")


def _template_pairs(spark: SparkSession, templates: Mapping[str, tuple[str, ...]]) -> DataFrame:
    rows = [(name, k, text) for name, texts in templates.items() for k, text in enumerate(texts)]
    split = spark.createDataFrame(rows, "license string, template int, text string").select(
        "license", "template", words(F.lower("text")).alias("w"))
    return (split.select("license", "template", "w", (F.size("w") - 1).alias("template_size"), _pairs("w", F.size("w") >= 2))
            .select("license", "template", "template_size", _pair_hash())
            .groupBy("license", "template", "template_size", "pair").agg(F.count(F.lit(1)).alias("template_count")))


def scan_licenses(docs: DataFrame, threshold: float = 0.8, templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per document: ``doc_id``, ``license`` (the best match), ``score`` and ``notices``.

    ``notices`` lists every passage whose Dice coefficient with a template is ``threshold`` or more:
    its licence, score and text, best first; ties go by licence name, then text. A passage reports the
    best template of each licence. Without notices, ``license`` and ``score`` are null and ``notices`` is empty; so
    are those of null and empty texts. The templates are a parameter, so their broadcast doesn't grow.
    """
    known = _template_pairs(docs.sparkSession, templates)
    sizes = known.agg(F.min("template_size"), F.max("template_size")).first()
    # |A| / |B| outside these bounds keeps 2 min(|A|, |B|) / (|A| + |B|) under the threshold
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    docs = keyed(docs)
    # a paragraph of one line is that line
    passages = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n")))
    split = (docs.select("_id", "_hash", F.explode(passages).alias("passage"))
             .select("_id", "_hash", "passage", words(F.lower("passage")).alias("w")))
    size = F.size("w") - 1
    # a filter on the words would make Spark split every passage again
    fitting = (size >= low * sizes[0]) & (size <= high * sizes[1]) & (size >= 1)
    looked_up = (split.select("_id", "_hash", "passage", "w", size.alias("size"), _pairs("w", fitting))
                 .select("_id", "_hash", "passage", "size", _pair_hash())
                 .join(F.broadcast(known), "pair")
                 .where((F.col("size") >= low * F.col("template_size")) & (F.col("size") <= high * F.col("template_size"))))
    passage = ["_id", "_hash", "passage", "size", "license", "template", "template_size"]
    common = (looked_up.groupBy(*passage, "pair", "template_count").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*passage).agg(F.sum(F.least("n", "template_count")).alias("common")))
    scored = (common.withColumn("score", 2 * F.col("common") / (F.col("size") + F.col("template_size")))
              .where(F.col("score") >= threshold)
              .groupBy("_id", "_hash", "passage", "license").agg(F.max("score").alias("score")))
    notices = scored.groupBy("_id", "_hash").agg(F.array_sort(F.collect_set(F.struct(
        (-F.col("score")).alias("score"), "license", F.col("passage").alias("text")))).alias("notices"))
    flipped = F.transform("notices", lambda n: F.struct(n["license"].alias("license"), (-n["score"]).alias("score"), n["text"].alias("text")))
    none = F.expr("cast(array() as array<struct<license:string,score:double,text:string>>)")
    return (docs.select("_id", "_hash").join(notices.select("_id", "_hash", flipped.alias("notices")), ["_id", "_hash"], "left")
            .select(original_id(), F.col("notices")[0]["license"].alias("license"), F.col("notices")[0]["score"].alias("score"),
                    F.coalesce("notices", none).alias("notices")))

"""Find licence notices and licence texts in documents.

Texts and templates are normalised to lower-case words without punctuation, so line breaks and comment
marks don't matter.  A template is compared with every stretch of a text that is as long as itself, by the
Dice coefficient over word pairs (2 * shared / sum of both sizes).  Joining the texts' word pairs with the
templates' tells where a template could stand: a coefficient of ``MIN_DICE`` needs a share of the template's
pairs, which bounds its size against the text and against the pairs found.  Only where enough of them
occur are stretches compared.

Null and blank texts hold no notice.  Repeated rows are each reported, with their own doc_id, null or
not.  Notices of one licence that touch count as one.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import let, read_table

MIN_DICE = 0.75
# Templates with up to this number of word pairs in all are sent to every task.
MAX_BROADCAST_PAIRS = 1_000_000

# The usual short notices of common licences, by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Released under the ISC License."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

# Opening passages and file headers of the licences themselves.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including
     without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
     of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
     conditions"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: 1. Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
     reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
     and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: 1. Redistributions of source code must retain the above
     copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
     reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
     and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names
     of its contributors may be used to endorse or promote products derived from this software without specific
     prior written permission."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at"""),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
     your option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
     your option) any later version."""),
    ("LGPL-3.0", """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version."""),
    ("AGPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
     (at your option) any later version."""),
    ("Unlicense", """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
     source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
]

TEMPLATES = NOTICES + TEXTS + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]


def word_pairs(text: Column) -> Column:
    """A hash of every pair of successive words, in order, without case and punctuation."""
    tokens = F.split(F.btrim(F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", " ")), " ")
    return let(tokens, lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))


def _closest(found: DataFrame, *group: str) -> DataFrame:
    """Of stretches that overlap within a group, the one with the largest coefficient (then the first)."""
    order = Window.partitionBy(*group).orderBy("first_pair", "last_pair", "license")
    reached = F.max("last_pair").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = found.withColumn("apart", F.coalesce(F.col("first_pair") > reached, F.lit(True)).cast("int"))
    columns = [c for c in found.columns if c not in group]
    return marked.withColumn("passage", F.sum("apart").over(order)).groupBy(*group, "passage").agg(
        F.min_by(F.struct(*columns), F.struct(-F.col("dice"), "first_pair", "license")).alias("best")).select(*group, "best.*")


def notices(docs: DataFrame, templates: DataFrame, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice found: doc_id, license, dice, and its place in the text's words.

    ``templates`` has the columns license and text.  ``first_word`` counts from 0.
    """
    wanted = templates.select("license", F.xxhash64("license", "text").alias("template"),
                              F.array_distinct(word_pairs(F.col("text"))).alias("pairs"),
                              F.size(word_pairs(F.col("text"))).alias("length")).distinct()
    longest, total = wanted.agg(F.coalesce(F.max("length"), F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    wanted = wanted.select("license", "template", "length", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    # With s shared pairs of a template's m, the coefficient is at most 2s / (m + s).
    least = F.col("size") * (min_dice / (2 - min_dice))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_pairs(F.col("text")).alias("pairs"))
    words = texts.select("row", "doc_id", F.size("pairs").alias("n"), F.posexplode("pairs").alias("at", "pair"))
    hits = words.join(F.broadcast(wanted) if total <= MAX_BROADCAST_PAIRS else wanted, "pair").where(F.col("n") >= least)
    place = Window.partitionBy("row", "template")
    hits = hits.withColumn("hits", F.count(F.lit(1)).over(place)).where(F.col("hits") >= least)
    ahead = F.collect_list(F.struct("at", "pair")).over(place.orderBy("at").rangeBetween(0, longest - 1))
    hits = hits.withColumn("ahead", F.filter(ahead, lambda hit: hit["at"] < F.col("at") + F.col("length")))
    shared, last = F.size(F.array_distinct("ahead.pair")), F.element_at("ahead", -1)["at"]
    found = hits.select("row", "doc_id", "license", F.col("at").alias("first_pair"), last.alias("last_pair"),
                        (2 * shared / (F.col("size") + last - F.col("at") + 1)).alias("dice")).where(F.col("dice") >= min_dice)
    best = _closest(_closest(found, "row", "license").select(*found.columns), "row")
    return best.select("doc_id", "license", "dice", F.col("first_pair").alias("first_word"),
                       (F.col("last_pair") - F.col("first_pair") + 2).alias("n_words"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole document table."""
    templates = spark.createDataFrame(TEMPLATES, "license string, text string")
    return notices(read_table(spark, tables_dir, "documents"), templates)

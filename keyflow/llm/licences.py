"""Licences of files: notices and licence texts compared with templates, and
inheritance from the nearest directory above that has a licence file.

Texts and templates are TF-IDF vectors over words, held as rows, so their
cosine is a join and a sum.  An SPDX line names its licence by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full texts, one file per licence, named by SPDX identifier.
TEXTS = os.path.join(os.path.dirname(os.path.abspath(__file__)), "licence_texts")
#: The usual short notices of each licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License."],
    "ISC": ["Released under the ISC License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 3-Clause License.",
                     "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt"],
    "CC0-1.0": ["Released under CC0 1.0 Universal. Creative Commons Public Domain Dedication."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0. Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0. Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
}
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
#: The header of files under a GNU licence, given its name and version.
GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License
as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.
You should have received a copy of the GNU {0} Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
#: A line with one of these may belong to a notice.
CUES = r"(?i)licen[cs]|copyright|\bspdx\b|redistribut|permission is hereby"
#: Such as LICENSE, COPYING.txt, LICENSE-APACHE-2.0, MIT-LICENSE.txt and LICENSES/MIT.txt, but no source files.
LICENCE_FILE = r"(?i)(?:\A|/)(?:licen[cs]es/[^/]+|(?:[\w.]+-)?(?:licen[cs]e|copying|unlicense)(?:[._-][\w.-]+)?)(?<!\.(?:py|js|ts|go|rs|java|cpp|c|h|css|html|json))\z"
#: First lines of licences whose texts are much like another's.
TITLES = {"AGPL-3.0": r"GNU AFFERO GENERAL PUBLIC LICENSE\s+Version 3\b", "CC-BY-4.0": r"(?:Creative Commons )?Attribution 4\.0 International\b",
          "CC-BY-NC-4.0": r"(?:Creative Commons )?Attribution-NonCommercial 4\.0 International\b"}
#: Comments: one between marks, or lines that each begin with a mark.
COMMENT = r"(?m)/\*[^*]*+(?:\*(?!/)[^*]*+)*+\*/|<!--[^-]*+(?:-(?!->)[^-]*+)*+-->|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?+)++"
NAMED = r"[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*(\(*{NAMED}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{NAMED}\)*)*)"


def known_licences() -> list[tuple[str, str]]:
    """Templates as pairs of licence and text: short notices, headers of source files and full texts."""
    pairs = [(name, text) for name, texts in NOTICES.items() for text in texts]
    pairs += [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MOZILLA_HEADER), *((name, GNU_HEADER.format(*given)) for name, given in GNU.items())]
    for file in sorted(os.listdir(TEXTS)):
        with open(os.path.join(TEXTS, file), encoding="utf-8") as f:
            pairs.append((file.removesuffix(".txt"), f.read()))
    return pairs


def notices(text: Column) -> Column:
    """The parts of a file that may be a licence notice: each comment with a
    cue, and together all other lines with one.  Null if there is none."""
    comments = F.filter(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), lambda part: part.rlike(CUES))
    lines = F.filter(F.split(F.regexp_replace(text, COMMENT, "\n"), "\n"), lambda line: line.rlike(CUES))
    return F.when(text.rlike(CUES), F.concat(comments, F.array(F.array_join(lines, "\n"))))


def terms(df: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """How often each word (letters, digits, inner dots and hyphens) stands in a text, on a log scale."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))
    return df.select(*keys, F.explode(words).alias("term")).groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def licences(df: DataFrame, path: str = "path", text: str = "text", templates: dict[str, str] | None = None, least: float = 0.35, least_whole: float = 0.7) -> DataFrame:
    """One row per path: ``licence`` (null if unknown), ``score`` and ``origin``
    (``own``, or the directory whose licence file holds).

    An SPDX line counts as it stands, without ``-only`` and ``-or-later``, and
    so do the first lines of a licence file that has one of ``TITLES``.  Files
    in a folder named LICENSES hold for the folder above it.
    Otherwise the most similar template wins if its cosine with a notice is at
    least ``least``, or with the whole text of a licence file at least
    ``least_whole``; ties go to the first name.  A file without a licence of
    its own takes that of the nearest directory upwards, starting with its own.
    Of several licence files in a directory the most similar one counts.  Rows
    with a null path are one file of unknown place; rows with equal paths are
    one file.
    """
    spark: SparkSession = df.sparkSession
    files = df.select(F.coalesce(F.col(path), F.lit("")).alias("path"), F.col(text).alias("text"))
    pairs = list(templates.items()) if templates else known_licences()
    known = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "template int, licence string, body string")
    model = terms(known, ["template", "licence"], F.col("body"))
    idf = model.groupBy("term").agg(F.log((len({name for name, _ in pairs}) + 1) / F.count_distinct("licence")).alias("idf"))
    model = model.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = model.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    model = F.broadcast(model.join(norms, "template").select("term", "template", "licence", (F.col("w") / F.col("norm")).alias("unit")))

    cued = files.where(F.col("text").rlike(CUES) | F.col("path").rlike(LICENCE_FILE))
    part = lambda whole: lambda body: F.struct(F.lit(whole).alias("whole"), body.alias("body"))
    parts = F.concat(F.transform(F.coalesce(notices(F.col("text")), F.array().cast("array<string>")), part(False)),
                     F.when(F.col("path").rlike(LICENCE_FILE), F.transform(F.array("text"), part(True))).otherwise(F.array().cast("array<struct<whole: boolean, body: string>>")))
    parts = cued.select("path", F.explode(parts).alias("part")).select("path", "part.*", F.xxhash64("part.body").alias("part")).dropDuplicates(["path", "whole", "part"])
    keys = ["path", "whole", "part"]
    weighed = terms(parts, keys, F.col("body")).join(F.broadcast(idf), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    lengths = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    dots = weighed.drop("idf").join(model, "term").groupBy(*keys, "template", "licence").agg(F.sum(F.col("w") * F.col("unit")).alias("dot"))
    scored = dots.join(lengths, keys).withColumn("score", F.round(F.col("dot") / F.col("length"), 9))
    scored = scored.where(F.col("score") >= F.when(F.col("whole"), least_whole).otherwise(least)).select("path", "licence", "score")
    named = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"(?i)-only\b|-or-later\b|\+", "")
    spdx = cued.select("path", named.alias("licence"), F.lit(2.0).alias("score")).where("licence != ''")
    titled = F.coalesce(*[F.when(F.col("text").rlike(rf"(?i)\A\s*{title}"), name) for name, title in TITLES.items()])
    titled = cued.where(F.col("path").rlike(LICENCE_FILE)).select("path", titled.alias("licence"), F.lit(2.0).alias("score")).where("licence is not null")
    own = scored.unionByName(spdx).unionByName(titled).groupBy("path").agg(F.min(F.struct((-F.col("score")).alias("score"), "licence")).alias("own"))
    own = own.select("path", F.struct(F.greatest("own.score", F.lit(-1.0)).alias("score"), "own.licence").alias("own"))

    folder = F.regexp_extract("path", r"(?s)\A(.*)/[^/]*\z", 1)
    by_folder = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(F.regexp_replace(folder, r"(?i)(?:\A|/)licen[cs]es\z", "").alias("above")).agg(F.min("own").alias("given"))
    folders = files.select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    upwards = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("above")).distinct()
    nearest = upwards.join(by_folder, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near"))
    rows = files.select("path").distinct().withColumn("folder", folder).join(own, "path", "left").join(nearest, "folder", "left")
    best = F.coalesce("own", "near.given")
    return rows.select(F.col("path").alias(path), best["licence"].alias("licence"), (-best["score"]).alias("score"),
                       F.when(F.col("own").isNotNull(), "own").otherwise(F.col("near.above")).alias("origin"))

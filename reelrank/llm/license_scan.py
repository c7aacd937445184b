"""Licences of files by TF-IDF cosine to templates, inherited from the nearest directory above.

Whole licence files, blocks of paragraphs that speak of a licence, as in headers, and single such lines
are compared with the templates as sparse word vectors: an equality join on words, so only passages
and templates with a word in common meet. Files without a licence of their own take that of the
licence file in the nearest directory above them, by a join on directory paths.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved

LEAST_LIKENESS = 0.6
#: The statements with which files declare common licences.
TEMPLATES = {
    "All rights reserved": ["All rights reserved."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
RESERVED = "All rights reserved"
#: Names after ``SPDX-License-Identifier``; relatives of a licence are here so that they are not taken for it.
SPDX_NAMES = [
    *("0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-2.0", "ISC", "MIT", "MIT-0", "MPL-1.1", "MPL-2.0"),
    *("Unlicense", "Zlib", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "CC-BY-3.0"),
    *("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"),
]
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed
in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {0} for more details. You should have received a copy of the {0} along with this program. If not, see
<https://www.gnu.org/licenses/>."""
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CUE = r"(?i)licen[cs]e|copyright|rights reserved"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.][a-z]+)?$"
# Paragraphs of licence texts and notices.
_TERMS = _CUE + "|redistribut|warrant|permission"
# What stands before the words of a comment's line.
_COMMENT = r"(?m)^[ \t]*(?:/[*]+|[*]+/?|//+|#+|--+|;+|%+|<!--)?[ \t\r]*"


def standard_templates() -> dict[str, list[str]]:
    """The wordings of each licence: statements, SPDX names, notices for headers and full texts."""
    found = {name: list(wordings) for name, wordings in TEMPLATES.items()}
    for name in SPDX_NAMES:
        endings = ["", "-only", "-or-later"] if name in _GNU else [""]
        found.setdefault(name, []).extend(f"SPDX-License-Identifier: {name}{ending}" for ending in endings)
    found["Apache-2.0"].append(_APACHE_NOTICE)
    for name, words in _GNU.items():
        found[name].append(_GNU_NOTICE.format(*words))
    for file in resources.files(__package__).joinpath("licenses").iterdir():
        found[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return found


def templates_table(spark: SparkSession, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """``license`` and ``text``, one row for each wording; the standard ones if none are given."""
    rows = [(name, text) for name, wordings in (templates or standard_templates()).items() for text in wordings]
    return spark.createDataFrame(rows, "license string, text string")


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; a point stays between digits, as in versions."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.]\p{N}+)*"), F.lit(0))


def _vectors(texts: DataFrame, key: list[str], weights: DataFrame, unseen: float) -> DataFrame:
    """Unit TF-IDF vectors of ``texts``: ``key``, ``word``, ``weight``. Words in no template weigh ``unseen``.

    Repeated words count by the logarithm, or the articles of long texts would make them alike.
    """
    counts = texts.select(*key, F.explode(_words("text")).alias("word")).groupBy(*key, "word").agg(F.count("*").alias("times"))
    raw = counts.join(weights, "word", "left").select(
        *key, "word", F.col("idf").isNotNull().alias("shared"), ((1 + F.log("times")) * F.coalesce("idf", F.lit(unseen))).alias("weight")
    )
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return raw.where("shared").join(norms, key).select(*key, "word", (F.col("weight") / F.col("norm")).alias("weight"))


def _passages(files: DataFrame) -> DataFrame:
    """What is compared of each file: ``path``, ``place``, ``whole`` and ``text``; ``whole`` is false for single lines.

    Neighbouring paragraphs that speak of a licence are one block, without the marks of comments.
    """
    is_licence = F.col("path").rlike(_LICENCE_FILE)
    paragraphs = F.split(F.regexp_replace("text", _COMMENT, ""), r"\n\n+")
    marked = F.transform(paragraphs, lambda p: F.when(p.rlike(_TERMS), p).otherwise(F.lit("\x01")))
    blocks = F.filter(F.split(F.array_join(marked, "\n"), "\x01"), lambda b: F.trim(b) != "")
    texts = F.concat(F.when(is_licence, F.array("text")).otherwise(F.array().cast("array<string>")), blocks)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_CUE))
    kind = lambda parts, whole: F.transform(parts, lambda t: F.struct(F.lit(whole).alias("whole"), t.alias("text")))
    speaking = files.where(F.col("text").rlike(_CUE) | (is_licence & F.col("text").isNotNull()))
    found = speaking.select("path", F.posexplode(F.concat(kind(texts, True), kind(lines, False))).alias("place", "part"))
    return found.select("path", "place", "part.*")


def own_licenses(files: DataFrame, templates: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """``path``, ``license`` and ``likeness`` of the files that declare a licence themselves.

    Everything that speaks of a licence is compared, wherever it stands. The closest template wins, the first by
    name if several are as close; but whole texts and blocks go before single lines, which may name other
    licences, and any licence before reserved rights.
    """
    wordings = templates.withColumn("wording", F.xxhash64("license", "text")).dropDuplicates(["wording"])
    number = wordings.count()
    weights = wordings.select("wording", F.explode(F.array_distinct(_words("text"))).alias("word")).groupBy("word").agg(
        (F.log((1 + F.lit(number)) / (1 + F.count("*"))) + 1).alias("idf")
    )
    unseen = math.log(1 + number) + 1
    key = ["path", "place", "whole"]
    left = _vectors(saved(_passages(files), "license-passages"), key, weights, unseen)
    right = _vectors(wordings, ["wording", "license"], weights, unseen).withColumnRenamed("weight", "template_weight")
    likeness = F.sum(F.col("weight") * F.col("template_weight"))
    close = left.join(right, "word").groupBy(*key, "license", "wording").agg(F.round(likeness, 6).alias("likeness"))
    best = close.where(F.col("likeness") >= least).groupBy("path", "whole", "license").agg(F.max("likeness").alias("likeness"))
    order = F.struct(F.col("license") != RESERVED, "whole", "likeness", F.transform(F.split("license", ""), lambda c: -F.ascii(c)))
    return best.groupBy("path").agg(F.max_by(F.struct("license", "likeness"), order).alias("best")).select("path", "best.*")


def _directory(path: str) -> Column:
    """The directory of a path, without the last slash; empty at the top."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, templates: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """``path``, ``license``, ``likeness``, ``origin`` and ``from_path`` for every file.

    ``origin`` is ``own``, ``inherited`` or ``none``; ``from_path`` is the file that declares the licence. Licence
    files are those named LICENSE, LICENCE, COPYING or UNLICENSE, with or without an ending. Null
    and empty texts declare nothing, a null path inherits nothing, and repeated paths
    get the same answer.
    """
    own = saved(own_licenses(files.where("path is not null"), templates, least), "own-licenses")
    given = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(_directory("path").alias("above")).agg(
        F.min(F.struct("path", "license", "likeness")).alias("given")
    )
    directories = files.where("path is not null").select(_directory("path").alias("directory")).distinct()
    steps = "split(directory, '/')"
    above = F.expr(f"concat(array(''), transform(sequence(1, size({steps})), i -> array_join(slice({steps}, 1, i), '/')))")
    nearest = directories.withColumn("above", F.explode(F.array_distinct(above))).join(given, "above").groupBy("directory").agg(
        F.max_by("given", F.length("above")).alias("given")
    )
    declared = own.select("path", F.struct("path", "license", "likeness").alias("own"))
    rows = files.select("path", _directory("path").alias("directory")).join(declared, "path", "left").join(nearest, "directory", "left")
    found = F.coalesce("own", "given")
    return rows.select(
        "path",
        found["license"].alias("license"),
        found["likeness"].alias("likeness"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").otherwise("none").alias("origin"),
        found["path"].alias("from_path"),
    )

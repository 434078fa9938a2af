"""Finding the licence of each file of a source tree.

Whole licence files, header comments, and paragraphs and lines that speak of
licensing are compared with the texts and notices of known licences, as sparse
TF-IDF vectors whose frequencies come from all such pieces. SPDX tags are read as
they are. A file without a notice of its own takes the licence of the nearest directory above it
that has a licence file. Everything is joins and aggregates; equal pieces and
files of one directory are handled once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollway.session import work_folder

#: Short notices by licence, with the usual wordings of a file header.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "The MIT License (MIT)"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "GPL-2.0": ["This program is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2, June 1991"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License Version 2.0"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the "
    "GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3"),
}
_APACHE_REST = (
    " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
    "express or implied. See the License for the specific language governing permissions and limitations under the License."
)
#: Least cosine between a piece of a file and a notice.
SIMILARITY = 0.7
_CUE = r"(?i)licen[cs]e|copyright|spdx|public domain"
_LICENCE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)[^/]*$"
_SPDX = r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*\)?)"
#: What comments begin and end their lines with.
_MARKS = r"(?m)^[ \t]*+(?:/?\*++/?|//[/!]*+|#++|--++|;++|%++|<!--|\"\"\")?[ \t]*+|[ \t\r]*+(?:\*/|-->|\"\"\")?[ \t\r]*+$"
_COMMENT_LINE = r"^\s*(?:$|#|//|/?\*|--|;|%|<!--)"
_BLOCK_COMMENT = r"(?s)^\s*(?:/\*|<!--|\"\"\")(.*?)(?:\*/|-->|\"\"\")"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), lambda word: word != "")


def notices() -> list[tuple[str, str]]:
    """Licences with their notices, file headers and full texts."""
    texts = {path.stem: path.read_text() for path in (Path(__file__).parent / "licence_texts").glob("*.txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    headers = [(name, _GNU_HEADER.format(*gnu) + rest) for name, gnu in _GNU.items() for rest in ("", _GNU_REST.format(gnu[0]))]
    headers.append(("Apache-2.0", NOTICES["Apache-2.0"][1] + _APACHE_REST))
    return [*((name, text) for name, known in NOTICES.items() for text in known), *headers, *sorted(texts.items())]


def pieces(path: Column, text: Column) -> Column:
    """The parts of a file that may be a notice, without comment marks.

    These are its lines and paragraphs that speak of licensing, the comment that
    it begins with and, of a licence file, the whole text.
    """
    plain = lambda part: F.regexp_replace(part, _MARKS, "")
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(_COMMENT_LINE)), True)
    header = F.when(code != 1, F.array_join(F.when(code == 0, lines).otherwise(F.slice(lines, F.lit(1), F.greatest(code - 1, F.lit(0)).cast("int"))), "\n"))
    parts = F.concat(lines, F.split(plain(text), r"\n\s*\n"), F.array(header, F.regexp_extract(text, _BLOCK_COMMENT, 1)))
    told = F.filter(parts, lambda part: part.rlike(_CUE) & ~part.rlike(f"^[^\n]*{_SPDX}[^\n]*$"))
    told = F.when(path.rlike(_LICENCE_FILE), F.concat(told, F.array(text))).otherwise(told)
    return F.array_distinct(F.transform(told, lambda part: F.trim(F.regexp_replace(plain(part), r"\s+", " "))))


def match_lines(lines: DataFrame) -> DataFrame:
    """``key``, ``licence`` and ``similarity`` for lines like a known notice.

    ``lines`` has distinct lines or longer pieces as ``line``, a ``key`` for each,
    and ``n``, how often it was found.
    Of equally similar licences the first by name is taken.
    """
    spark = lines.sparkSession
    templates = notices()
    known = spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(templates)], "licence string, notice int, text string")
    terms = lines.select("key", "n", F.explode(_words(F.col("line"))).alias("word")).groupBy("key", "n", "word").agg(F.count("*").alias("tf"))
    known = known.select("licence", "notice", F.explode(_words(F.col("text"))).alias("word")).groupBy("licence", "notice", "word").agg(F.count("*").alias("tf"))
    # Each notice counts once, so that its words have a frequency in any corpus.
    counted = terms.select("word", "n").union(known.select("word", F.lit(1).cast("bigint"))).groupBy("word").agg(F.sum("n").alias("df"))
    total = lines.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()[0] + len(templates)
    weights = counted.select("word", (F.log((1 + F.lit(total)) / (1 + F.col("df"))) + 1).alias("idf"))

    def weighed(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        rows = rows.join(weights, "word").select(*keys, "word", (F.col("tf") * F.col("idf")).alias("w"))
        return rows, rows.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))

    line_words, line_norms = weighed(terms, "key")
    notice_words, notice_norms = weighed(known, "licence", "notice")
    dots = (
        line_words.join(notice_words.withColumnRenamed("w", "v"), "word")
        .groupBy("key", "licence", "notice")
        .agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    )
    found = dots.join(line_norms, "key").join(notice_norms.withColumnRenamed("norm", "other"), ["licence", "notice"])
    found = found.withColumn("similarity", F.round(F.col("dot") / (F.col("norm") * F.col("other")), 6)).where(F.col("similarity") >= SIMILARITY)
    best = found.groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("best"))
    return best.select("key", F.col("best.licence").alias("licence"), (-F.col("best.s")).alias("similarity"))


def find_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without their text, with each file's licence.

    Adds ``licence``, ``similarity`` and ``licence_from``: ``file`` for a notice
    of the file's own, else the directory whose licence file applies; all three
    are null where neither is found. Of several notices the most similar counts,
    and of several licence files in a directory likewise. A null path inherits
    nothing, a null text has no notice, and rows that repeat a path share one
    licence. Paths have slashes between directories.
    """
    spark = files.sparkSession
    added = ("licence", "similarity", "licence_from")
    files = files.drop(*(c for c in added if c not in (path, text)))
    speaks = F.col(text).rlike(_CUE) | (F.col(path).rlike(_LICENCE_FILE) & F.col(text).isNotNull())
    tag = F.regexp_replace(F.regexp_extract(text, _SPDX, 1), r"-only\b|-or-later\b|(?<=[0-9])\+", "")
    tag = F.regexp_replace(tag, r"^\(([^()]*)\)?$", "$1")
    lines = F.when(speaks, pieces(F.coalesce(F.col(path), F.lit("")), F.col(text)))
    folder = work_folder(spark, "licence-lines")
    files.withColumns({"_lines": lines, "_tag": F.when(speaks, F.nullif(tag, F.lit("")))}).drop(text).write.parquet(folder)
    read = spark.read.parquet(folder).withColumn("_directory", F.regexp_replace(path, "/?[^/]*$", ""))

    each = read.select(F.col(path).alias("_path"), "_directory", F.explode("_lines").alias("line")).withColumn("key", F.md5("line"))
    matched = match_lines(each.groupBy("key").agg(F.first("line").alias("line"), F.count("*").alias("n")))
    found = each.drop("line").join(matched, "key").select("_path", "_directory", (-F.col("similarity")).alias("s"), "licence")
    tagged = read.where("_tag is not null").select(F.col(path).alias("_path"), "_directory", F.lit(-1.0).alias("s"), F.col("_tag").alias("licence"))
    named = found.union(tagged).groupBy("_path", "_directory").agg(F.min(F.struct("s", "licence")).alias("own"))
    folder = work_folder(spark, "licence-notices")
    named.write.parquet(folder)
    named = spark.read.parquet(folder)

    granted = named.where(F.col("_path").rlike(_LICENCE_FILE)).groupBy("_directory").agg(F.min("own").alias("above"))
    parts = F.split("_directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("at")))
    directories = read.select("_directory").where("_directory is not null").distinct().select("_directory", F.explode(ancestors).alias("up"))
    nearest = (
        directories.join(granted.withColumnRenamed("_directory", "at"), F.col("up.at") == F.col("at"))
        .groupBy("_directory")
        .agg(F.max_by(F.struct("above", "at"), "up.depth").alias("inherited"))
    )
    own = named.select(F.col("_path").alias(path), "own")
    both = read.join(own, path, "left").join(nearest, "_directory", "left")
    chosen = F.coalesce("own", "inherited.above")
    return both.select(
        *files.drop(text).columns,
        chosen["licence"].alias("licence"),
        (-chosen["s"]).alias("similarity"),
        F.when(F.col("own").isNotNull(), "file").otherwise(F.col("inherited.at")).alias("licence_from"),
    )

"""License scan: notices are matched to templates, directories hand licences down.

Single lines are compared with short notices, and whole texts, header comments and
paragraphs also with licence texts and standard headers. The measure is the cosine of sparse
TF-IDF vectors; the document frequencies of all terms are counted over the whole table. A
file without a notice of its own inherits the licence of the nearest directory above it that
holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curated_lake.llm.common import ASCII_LOWER, DOCUMENTS, map_texts, read_table, stored, workspace

#: Short notices by which files name common licences.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
)
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
#: The first paragraph of a GNU header names the licence; the others may be left out.
GNU_TERMS = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{0} Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version."""
GNU_WARRANTY = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for
more details. You should have received a copy of the GNU {0} Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""
GNU_LICENSES = (
    ("AGPL-3.0", "Affero General", "3"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
)
#: What the NonCommercial licence says beyond the Attribution licence.
NON_COMMERCIAL = """Attribution-NonCommercial 4.0 International. NonCommercial means not primarily intended for or
directed towards commercial advantage or monetary compensation. For purposes of this Public License, the exchange of
the Licensed Material for other material by digital file-sharing or similar means is NonCommercial provided there is
no payment of monetary compensation in connection with the exchange. For NonCommercial purposes only; for
NonCommercial purposes only; other than for NonCommercial purposes; for NonCommercial purposes only.
Attribution-NonCommercial Attribution-NonCommercial"""


@cache
def templates() -> list[tuple[str, str]]:
    """Names and texts of all templates, the one-line notices first."""
    files = resources.files("curated_lake.llm").joinpath("license_texts").iterdir()
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in files if file.name.endswith(".txt")}
    # These two texts repeat another one but for a few words, which tell them apart.
    texts["AGPL-3.0"] = re.sub(r"(?i)(gnu) (general)", r"\1 Affero \2", texts["GPL-3.0"])
    texts["CC-BY-NC-4.0"] = texts["CC-BY-4.0"] + NON_COMMERCIAL
    headers = [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MOZILLA_HEADER)]
    for name, kind, version in GNU_LICENSES:
        terms = GNU_TERMS.format(kind, version)
        headers += [(name, terms), (name, terms + GNU_WARRANTY.format(kind))]
    return [*NOTICES, *headers, *sorted(texts.items())]


LEAST_COSINE = 0.75
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"

TERM = re.compile(rb"[a-z0-9]+(?:\.[0-9]+)*")


def terms_of(text: str) -> list[bytes]:
    return TERM.findall(text.encode().translate(ASCII_LOWER))


#: Terms without which a line is no notice; they spare most lines the comparison.
MARKS = (b"licen", b"released under")

#: One comment, or a run of commented lines, at the top of a file.
COMMENT = re.compile(r"""\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:(?:\#|//|--|;|%)[^\n]*\n?[ \t]*)+)""", re.DOTALL)
#: Lines without a word, which part paragraphs, in comments too.
PARAGRAPH_END = re.compile(r"\n(?:[^\w\n]*\n)+")


def blocks_of(text: str) -> set[str]:
    """The whole text, the comments at its top, singly and together, and its paragraphs."""
    comments, at = [], 0
    while comment := COMMENT.match(text, at):
        comments.append(comment[0])
        at = comment.end()
    return {text, text[:at], *comments, *PARAGRAPH_END.split(text)}


class Matcher:
    """Compares lines and blocks with the templates, as far as the weights of the templates' terms tell."""

    def __init__(self, documents: int, frequency: dict[str, int]):
        self.names = [name for name, _ in templates()]
        terms = sorted({term for _, text in templates() for term in terms_of(text)})
        self.column = {term: i for i, term in enumerate(terms)}
        self.weight = np.array([math.log((1 + documents) / (1 + frequency.get(t.decode(), 0))) + 1 for t in terms])
        self.templates = np.zeros((len(terms), len(self.names)))
        for number, (_, text) in enumerate(templates()):
            for term, n in Counter(terms_of(text)).items():
                self.templates[self.column[term], number] = n * self.weight[self.column[term]]
        self.templates /= np.sqrt((self.templates**2).sum(axis=0))
        self.shares = self.templates[:, len(NOTICES) :] ** 2

    def compare(self, text: str, first: int = 0) -> dict | None:
        """The nearest template from `first` on, whatever the terms outside the templates weigh.

        `dot` is the product with the template's unit vector, `square` the squared length of
        the vector of known terms, and `others` counts the terms that lengthen it further.
        """
        terms = Counter(terms_of(text))
        known = [(self.column[t], n) for t, n in terms.items() if t in self.column]
        if not known:
            return None
        at, counts = map(list, zip(*known, strict=True))
        vector = np.array(counts) * self.weight[at]
        dots = vector @ self.templates[at]
        best = first + int(dots[first:].argmax())
        others = [{"term": t.decode(), "n": n} for t, n in terms.items() if t not in self.column]
        return {"license": self.names[best], "dot": float(dots[best]), "square": float(vector @ vector), "others": others}

    def may_hold_block(self, text: str) -> bool:
        """Whether the text has enough terms of a licence text or header for any block to match."""
        at = [self.column[t] for t in set(terms_of(text)) if t in self.column]
        return bool(at) and self.shares[at].sum(axis=0).max() >= LEAST_COSINE**2

    def notices(self, text: str) -> list[dict]:
        """Every line that could be a notice and every block that could be a licence, compared.

        `whole` marks what is compared as the text's only content.
        """
        parts: set[str] = set()
        for line in text.splitlines():
            lowered = line.encode().translate(ASCII_LOWER)
            if any(mark in lowered for mark in MARKS):
                # Notices may stand inside a longer line, so its sentences are compared too.
                parts.update((line, *re.split(r"(?<=[.;!?])\s+", line)))
        found = [(part.strip() == text.strip(), self.compare(part)) for part in sorted(parts)]
        blocks = [(block == text, self.compare(block, len(NOTICES))) for block in sorted(blocks_of(text))] if self.may_hold_block(text) else []
        if parts:
            blocks.append((True, self.compare(text)))
        # A term weighs at least 1, so blocks left out here cannot match.
        found += [(whole, b) for whole, b in blocks if b and b["dot"] >= LEAST_COSINE * math.sqrt(b["square"] + sum(o["n"] ** 2 for o in b["others"]))]
        return [{**x, "whole": whole} for whole, x in found if x]


def count_terms(texts: DataFrame) -> DataFrame:
    """In how many texts each term stands: `term, n`; the null term counts all texts."""

    def count(ids: list, texts: list[str]) -> dict[str, list]:
        found = Counter(term for text in texts for term in set(terms_of(text)))
        return {"term": [None, *(t.decode() for t in found)], "n": [len(texts), *found.values()]}

    return map_texts(texts, count, "term string, n long", keep_id=False).groupBy("term").agg(F.sum("n").alias("n"))


def nearest_templates(texts: DataFrame) -> DataFrame:
    """Every row of an `id, text` table with its nearest template: `id, license, similarity, alone`.

    `alone` tells whether the text is a licence or notice as a whole, with little beside it.
    """
    path = workspace(texts.sparkSession, "licenses")
    frequency = stored(count_terms(texts), path("frequency"))
    wanted = sorted({term.decode() for _, text in templates() for term in terms_of(text)})
    counts = {r["term"]: r["n"] for r in frequency.where(F.col("term").isNull() | F.col("term").isin(wanted)).collect()}
    documents = counts.pop(None, 0)

    matchers: list[Matcher] = []

    def match(ids: list, texts: list[str]) -> dict[str, list]:
        if not matchers:
            matchers.append(Matcher(documents, counts))
        return {"id": ids, "notices": [matchers[0].notices(text) for text in texts]}

    columns = "notices array<struct<license:string,dot:double,square:double,others:array<struct<term:string,n:long>>,whole:boolean>>"
    compared = stored(map_texts(texts, match, columns).withColumn("row", F.monotonically_increasing_id()), path("compared"))
    notices = compared.select("row", F.posexplode("notices").alias("notice", "found")).select("row", "notice", "found.*")
    # Terms outside the templates are weighed where their frequencies lie, however many there are.
    weight = F.log((1.0 + documents) / (1 + F.col("frequency"))) + 1
    others = (
        notices.select("row", "notice", F.explode("others").alias("other")).select("row", "notice", "other.*")
        .join(frequency.select("term", F.col("n").alias("frequency")), "term")
        .groupBy("row", "notice").agg(F.sum((F.col("n") * weight) ** 2).alias("added"))
    )
    cosine = F.col("dot") / F.sqrt(F.col("square") + F.coalesce("added", F.lit(0.0)))
    best = (
        notices.drop("others").join(others, ["row", "notice"], "left")
        .groupBy("row").agg(
            F.max(F.struct(cosine.alias("similarity"), "license")).alias("best"),
            F.max(F.col("whole") & (cosine >= LEAST_COSINE)).alias("alone"))
    )
    similarity = F.coalesce("best.similarity", F.lit(0.0))
    return compared.join(best, "row", "left").select(
        "id", F.when(similarity >= LEAST_COSINE, F.col("best.license")).alias("license"), similarity.alias("similarity"),
        F.coalesce("alone", F.lit(False)).alias("alone"))


def folder_of(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, id_col: str, path: Column, text_col: str = "text", named: bool = True) -> DataFrame:
    """The licence of every file: `id, path, license, similarity, origin, license_path`.

    `origin` is `notice` for a file's own notice and `inherited` for one of the nearest
    licence file in its folder or above; both are null where neither exists. Of several
    licence files in a folder the first by path counts. Null texts hold no notice, and a
    file with a null path inherits nothing. Every row gives one row.

    Licence files are told by their names. Where files have no names of their own, as
    crawled documents, set `named` to false: then a file that says little but its licence,
    like a site's licence page, is the licence file of its folder.
    """
    rows = files.select(F.struct(files[id_col].alias("id"), path.alias("path")).alias("id"), F.coalesce(files[text_col], F.lit("")).alias("text"))
    own = nearest_templates(rows).select("id.*", "license", "similarity", "alone")
    own = own.withColumn("folder", folder_of(F.col("path")))
    licensed = (
        own.where(F.col("license").isNotNull() & (F.col("path").rlike(LICENSE_FILE) if named else F.col("alone")))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.min(F.struct("path", "license")).alias("given"))
    )
    # Folders are far fewer than files; each looks for a licence in itself and above.
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    nearest = (
        own.where("folder is not null").select("folder").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    )
    inherits = F.col("license").isNull() & F.col("given").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "id", "path",
        F.coalesce("license", "given.license").alias("license"),
        "similarity",
        F.when(F.col("license").isNotNull(), F.lit("notice")).when(inherits, F.lit("inherited")).alias("origin"),
        F.when(F.col("license").isNotNull(), F.col("path")).when(inherits, F.col("given.path")).alias("license_path"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence of every document, which lies in the folder of its source and language."""
    docs = read_table(spark, source_dir, DOCUMENTS)
    path = F.concat_ws("/", docs["source"], docs["lang"], docs["doc_id"].cast("string"))
    return scan_licenses(docs, "doc_id", path, named=False).withColumnRenamed("id", "doc_id")

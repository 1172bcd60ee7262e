"""The licence of every file: from its own notice, else from the nearest licence file above it.

Licence files and source headers are compared with full licence texts and standard headers, and in other
files the passages that speak of a licence with short notices, by the cosine of sparse TF-IDF vectors.
Files without a notice take the licence of the closest directory that has a licence file,
found by joins on directory paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib.resources import files as package_files
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haneul.operators.joins import broadcast_if_small
from haneul.session import checkpoint_dir

GNU_HEADER = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
              "either version {} of the License, or (at your option) any later version.")
GNU_HEADER_ONLY = "redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation"
GNU_LICENCES = {"GPL-1.0": ("General Public License", "1"), "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
                "LGPL-2.0": ("Library General Public License", "2"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
                "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3")}
# Standard source headers by SPDX identifier.
HEADERS = {
    **{name: [GNU_HEADER.format(*of), GNU_HEADER_ONLY.format(*of)] for name, of in GNU_LICENCES.items()},
    "Apache-2.0": ["under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at"],
}
# The section that sets the AGPL apart from the GPL, which it otherwise repeats.
AGPL_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with
it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by
providing access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating copying of software.
"""
# Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
            "to deal in the Software without restriction"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
}
SPEAKS_OF_LICENCE = re.compile(r"licen[cs]|redistribution|permission (is|to)", re.I)
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-.][^/]*)?$"
TERM = re.compile(r"\w+")


def licence_texts() -> list[tuple[str, str]]:
    """Full texts and source headers with their SPDX identifiers."""
    full = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in package_files("haneul.llm").joinpath("licence_texts").iterdir()
            if f.name.endswith(".txt")}
    gpl = full["GPL-3.0"].replace("GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    full["AGPL-3.0"] = re.sub(r"13\. Use with the GNU Affero.*?(?=14\. )", AGPL_SECTION, gpl, flags=re.S)
    return [*sorted(full.items()), *((name, text) for name, group in HEADERS.items() for text in group)]


class TextMatcher:
    """Finds the licence text most like some part of a file, whatever else is in the file.

    Texts are sparse TF-IDF vectors of their three-word runs, compared by cosine.
    """

    def __init__(self, texts: list[tuple[str, str]]):
        counts = [Counter(self.runs(text)) for _, text in texts]
        holders = Counter(run for found in counts for run in found)
        self.names = [name for name, _ in texts]
        self.weight = {run: 1 + math.log((1 + len(texts)) / (1 + n)) for run, n in holders.items()}
        self.unknown = 1 + math.log(1 + len(texts))
        self.vectors = [self.vector(found) for found in counts]
        self.squares = [sum(x * x for x in vector.values()) for vector in self.vectors]
        self.holders = defaultdict(list)
        for i, found in enumerate(counts):
            for run in found:
                self.holders[run].append(i)

    @staticmethod
    def runs(text: str) -> list[tuple[str, str, str]]:
        words = TERM.findall(text.lower())
        return [*zip(words, words[1:], words[2:])]

    def vector(self, counts: Counter) -> dict[tuple[str, str, str], float]:
        return {run: n * self.weight.get(run, self.unknown) for run, n in counts.items()}

    def spans(self, runs: list[tuple[str, str, str]]) -> dict[int, tuple[int, int]]:
        """For each licence text with a run in common, the part of the file where the squared weights of
        common runs exceed those of all others the most."""
        squares = [self.weight.get(run, self.unknown) ** 2 for run in runs]
        before = [0.0, *accumulate(squares)]
        places = defaultdict(list)
        for place, run in enumerate(runs):
            for i in self.holders.get(run, ()):
                places[i].append(place)
        spans = {}
        for i, found in places.items():
            most, gain, start, last = 0.0, 0.0, 0, 0
            for place in found:
                gain -= before[place] - before[last]
                if gain <= 0:
                    gain, start = 0.0, place
                gain, last = gain + squares[place], place + 1
                if gain > most:
                    most, spans[i] = gain, (start, last)
        return spans

    def __call__(self, text: str | None, least: float) -> tuple[float, str | None]:
        """Similarity and name of the licence text found, of those with a similarity of ``least`` on.

        Where several fit the same part, the one that shares the most over what it lacks counts, so a licence wins
        over a shorter one that it repeats. Of texts that follow each other, the first counts.
        """
        if not text or not SPEAKS_OF_LICENCE.search(text):
            return 0.0, None
        runs, fitting = self.runs(text), []
        for i, (start, end) in self.spans(runs).items():
            part = self.vector(Counter(runs[start:end]))
            common = sum(x * self.vectors[i].get(run, 0.0) for run, x in part.items())
            similarity = common / math.sqrt(self.squares[i] * sum(x * x for x in part.values()))
            if similarity >= least:
                fitting.append((2 * common - self.squares[i], similarity, self.names[i], start, end))
        best = (0.0, 0.0, None, 0, 0)
        while fitting:
            best = max(fitting)
            fitting = [f for f in fitting if f[4] <= best[3]]
        return best[1:3]


class NoticeMatcher:
    """Finds the standard notice closest to a text's passages."""

    def __init__(self, notices: dict[str, list[str]]):
        texts = [(name, Counter(TERM.findall(t.lower()))) for name, group in notices.items() for t in group]
        holders = Counter(term for _, terms in texts for term in terms)
        self.weight = {term: 1 + math.log((1 + len(texts)) / (1 + n)) for term, n in holders.items()}
        self.unknown = 1 + math.log(1 + len(texts))
        self.vectors = [(name, self._vector(terms)) for name, terms in texts]
        self.known: dict[str, tuple[float, str]] = {}

    def _vector(self, terms: Counter) -> dict[str, float]:
        vector = {term: n * self.weight.get(term, self.unknown) for term, n in terms.items()}
        size = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        return {term: x / size for term, x in vector.items()}

    def passage(self, text: str) -> tuple[float, str]:
        vector = self._vector(Counter(TERM.findall(text.lower())))
        return max((sum(x * vector.get(term, 0.0) for term, x in notice.items()), name) for name, notice in self.vectors)

    def __call__(self, text: str | None) -> tuple[float, str | None]:
        """Best similarity and its licence over all lines and paragraphs that speak of a licence."""
        best: tuple[float, str | None] = (0.0, None)
        for kind in (r"[^\n]+", r"[^\n]+(?:\n[^\n]+)+") if text and SPEAKS_OF_LICENCE.search(text) else ():
            for found in re.finditer(kind, text):
                if SPEAKS_OF_LICENCE.search(found[0]):
                    best = max(best, self.passage(found[0]), key=lambda x: x[0])
        return best


def file_licences(files: DataFrame, least: float = 0.7) -> DataFrame:
    """path, licence, similarity (of the file's own licence text or notice) and licence_file (where an inherited licence comes from).

    ``files`` has path and text. A text or notice counts from a similarity of ``least`` on. Of several
    licence texts in one file the first counts. Of several licence files in a directory the most similar counts, then the first by name. Files without a notice and
    without a licence file above them, and those with a null path and no notice, have a null licence.
    """
    checkpoint_dir(files.sparkSession)
    texts = files.sparkSession.sparkContext.broadcast(licence_texts())

    def read(batches):
        whole, notice = TextMatcher(texts.value), NoticeMatcher(NOTICES)

        def match(text):
            found = whole(text, least)
            return found if found[1] else notice(text)

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                score, name = zip(*map(match, part.column(1).to_pylist())) if part.num_rows else ((), ())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([n if s >= least else None for s, n in zip(score, name)], pa.string()),
                                                  pa.array(score, pa.float64())], names=["path", "own", "similarity"])

    found = files.select("path", "text").mapInArrow(read, "path string, own string, similarity double").withColumn(
        "directory", F.regexp_replace("path", "/?[^/]*$", "")).checkpoint()
    given = (found.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("directory")
             .agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "path", "own")).alias("given"))
             .select(F.col("directory").alias("above"), F.col("given.path").alias("licence_file"), F.col("given.own").alias("given")))
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))
    nearest = (found.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
               .join(broadcast_if_small(given), "above").groupBy("directory")
               .agg(F.max_by(F.struct("licence_file", "given"), F.length("above")).alias("nearest")))
    own = F.col("own").isNotNull()
    return (found.join(broadcast_if_small(nearest), "directory", "left")
            .select("path", F.coalesce("own", "nearest.given").alias("licence"), "similarity", F.when(~own, F.col("nearest.licence_file")).alias("licence_file")))

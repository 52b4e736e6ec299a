"""Licences of files, from their own statements or from the directories above.

Lines of a file, lines that follow each other and whole paragraphs are compared with
the wordings of known licences by the cosine of their term weights (term count times
inverse document frequency), and so is the whole text of a licence file. A file
without a statement of its own takes the licence of the licence file in the nearest
directory above it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.features import MARKS, summed_table, text_bytes, word_hashes
from courtside.llm.tokens import steps
from courtside.sources.storage import cut_lineage

# Wordings by which licences are named in files, a paragraph each: short statements,
# titles, standard headers, and passages found only in the licence's full text.
TEMPLATES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.

Apache License 2.0

Apache License Version 2.0, January 2004 http://www.apache.org/licenses/

Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-3-Clause": """Use of this source code is governed by a BSD-style license.

BSD 3-Clause License

Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.

Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "CC-BY-4.0": """Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License.

Licensed under CC BY 4.0.

Creative Commons Attribution 4.0 International

This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.

Creative Commons Attribution-NonCommercial 4.0 International

This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.

Creative Commons Attribution-ShareAlike 4.0 International

This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC0-1.0": """Dedicated to the public domain under CC0 1.0 Universal.

CC0 1.0 Universal""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.

GNU General Public License Version 2, June 1991

This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.

GNU General Public License Version 3, 29 June 2007

This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """Licensed under the GNU Lesser General Public License, version 2.1.

GNU Lesser General Public License Version 2.1, February 1999

This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """Licensed under the GNU Lesser General Public License, version 3.

GNU Lesser General Public License Version 3, 29 June 2007

This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "MIT": """Released under the MIT License.

MIT License

Licensed under the MIT License.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "MPL-1.1": """Mozilla Public License Version 1.1

The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.

Mozilla Public License Version 2.0

This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "proprietary": """All rights reserved. No part may be reproduced without permission.

All rights reserved.""",
}

# Stands beside many licences in copyright notices, and counts only where none is stated.
RESERVED = "proprietary"

LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
NEWLINE = 10


def _terms(text: str) -> np.ndarray:
    return word_hashes(text_bytes(pa.array([text]))[0], MARKS)[0]


class _Weights:
    """Weighted wordings over the terms they use; other terms weigh like the rarest.

    ``telling`` marks terms of which any text with a cosine of ``least`` has one."""

    def __init__(self, templates: Mapping[str, str], vocabulary: np.ndarray, found: np.ndarray, texts: float, least: float):
        wordings = [(name, part) for name, text in templates.items() for part in text.split("\n\n")]
        self.names, self.vocabulary = [name for name, _ in wordings], vocabulary
        self.rarity = np.log((texts + 1) / (found + 1)) + 1
        self.other = float(np.log(texts + 1) + 1)
        self.matrix = np.zeros((len(vocabulary) + 1, len(wordings)))
        for k, (_, text) in enumerate(wordings):
            np.add.at(self.matrix[:, k], np.searchsorted(vocabulary, _terms(text)), 1)
        self.matrix[:-1] *= self.rarity[:, None]
        self.matrix /= np.linalg.norm(self.matrix, axis=0)
        # A text's cosine is at most the length of the wording's part that it shares:
        # the rarest terms are taken until the others alone are too short.
        self.telling = np.zeros(len(vocabulary) + 1, dtype=bool)
        rarest = np.argsort(-self.rarity, kind="stable")
        for shares in self.matrix[rarest].T ** 2:
            before = np.cumsum(shares) - shares
            self.telling[rarest[(shares > 0) & (before <= 1 - least**2 + 1e-9)]] = True

    def places(self, terms: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == terms, at, len(self.vocabulary))

    def best(self, terms: np.ndarray) -> tuple[float, int]:
        """The highest cosine of these terms with a template, and the template's number."""
        counts = Counter(terms.tolist())
        at = self.places(np.fromiter(counts, np.uint64, len(counts)))
        weights = np.fromiter(counts.values(), float, len(counts)) * np.append(self.rarity, self.other)[at]
        cosines = weights @ self.matrix[at] / np.linalg.norm(weights)
        return min(1.0, float(cosines.max())), int(cosines.argmax())


def _runs(telling: np.ndarray, block: np.ndarray) -> set[tuple[int, int]]:
    """Runs of lines (from, to) to compare: up to three lines around each telling
    one, its whole block, and the block from its first telling line to its last."""
    runs: set[tuple[int, int]] = set()
    lines = np.flatnonzero(telling)
    starts, ends = (np.searchsorted(block, block[lines], side=side) for side in ("left", "right"))
    for k, start, end in zip(lines.tolist(), starts.tolist(), ends.tolist()):
        runs |= {(max(start, k - a), min(end, k + b)) for a, b in ((0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (2, 1))}
    if len(lines):
        first = np.flatnonzero(np.diff(starts, prepend=-1))
        last = np.append(first[1:], len(lines)) - 1
        runs |= set(zip(starts[first].tolist(), ends[first].tolist()))
        runs |= set(zip(lines[first].tolist(), (lines[last] + 1).tolist()))
    return runs


def _statements(texts: pa.Array, whole: np.ndarray, weights: _Weights, least: float) -> Iterator[tuple[int, str, float]]:
    """(row, licence, cosine) of each text's best statement of at least ``least``.
    Where ``whole`` holds, the text as a whole counts as a statement too."""
    data, offsets = text_bytes(texts)
    terms, starts = word_hashes(data, MARKS)
    if not len(terms):
        return
    line = np.cumsum(data == NEWLINE)[starts]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    edges = np.append(first, len(terms))
    places = weights.places(terms)
    known = np.append(0, np.cumsum(places < len(weights.vocabulary)))
    block = np.cumsum(np.diff(line[first], prepend=-1) > 1)  # texts are some line ends apart
    text = np.searchsorted(offsets, starts, side="right") - 1
    best: dict[int, tuple[bool, float, int]] = {}

    def compare(row: int, a: int, b: int) -> None:
        cosine, k = weights.best(terms[a:b])
        if cosine >= least:
            best[row] = max(best.get(row, (False, 0.0, 0)), (weights.names[k] != RESERVED, cosine, k))

    for a, b in _runs(np.logical_or.reduceat(weights.telling[places], first), block):
        if known[edges[b]] - known[edges[a]] > 1:
            compare(int(text[edges[a]]), edges[a], edges[b])
    for row in np.flatnonzero(whole):
        a, b = np.searchsorted(text, row), np.searchsorted(text, row, side="right")
        if b > a:
            compare(int(row), a, b)
    yield from ((row, weights.names[k], cosine) for row, (_, cosine, k) in best.items())


def own_licenses(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """path, license and score of every file (path, text) with a statement of its own.

    ``templates`` has the wordings of each licence, separated by empty lines."""
    vocabulary = np.unique(np.concatenate([_terms(t) for t in templates.values()]))

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for a, b in steps(batch.column("text")):
            data, offsets = text_bytes(batch.column("text").slice(a, b - a))
            terms, starts = word_hashes(data, MARKS)
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            own = vocabulary[at] == terms
            text = np.searchsorted(offsets, starts[own], side="right")
            table[:-1] += np.bincount(np.unique(text * len(vocabulary) + at[own]) % len(vocabulary), minlength=len(vocabulary))
            table[-1] += b - a

    found = summed_table(files.select("text"), len(vocabulary) + 1, add)
    weights = _Weights(templates, vocabulary, found[:-1], found[-1], least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in steps(batch.column("text")):
                whole = batch.column("whole").slice(a, b - a).to_numpy(zero_copy_only=False).astype(bool)
                made = list(_statements(batch.column("text").slice(a, b - a), whole, weights, least))
                rows, names, scores = zip(*made) if made else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("path").take(pa.array([a + r for r in rows], pa.int64())), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=["path", "license", "score"],
                )

    whole = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.lit(False)).alias("whole")
    return files.select("path", "text", whole).mapInArrow(run, "path string, license string, score double")


def scan_licenses(files: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """path, license, score and ``source`` of every file (path, text).

    ``source`` is the file's own path if it states a licence, else the path of the
    licence file in the nearest directory above; all three are null where there is
    neither. Of several licence files in a directory the best match counts, then
    the smallest path. Null and empty texts state nothing; a null path inherits
    nothing; repeated rows with one path are one file, with its best statement.
    """
    best = Window.partitionBy("path").orderBy(F.desc("score"), "license")
    own = own_licenses(files.where(F.col("path").isNotNull()), templates, least)
    own = cut_lineage(own.withColumn("nth", F.row_number().over(best)).where("nth = 1").drop("nth"))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    rank = F.max(F.struct("score", F.col("path").alias("source"), "license"))
    stated = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(rank.alias("found"))
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (
        folders.select("folder", F.inline(levels))
        .join(stated, "above")
        .groupBy("folder")
        .agg(F.max(F.struct("depth", "found"))["found"].alias("found"))
    )
    paths = files.select("path").distinct().withColumn("folder", folder)
    named = paths.join(own, "path", "left").join(nearest, "folder", "left")
    return named.select(
        "path",
        F.coalesce("license", "found.license").alias("license"),
        F.coalesce("score", "found.score").alias("score"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("found.source")).alias("source"),
    )

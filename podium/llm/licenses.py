"""Detection of licence texts and notices inside documents.

A passage is compared with each template by the Dice coefficient of their word
pairs, 2 |A and B| / (|A| + |B|). A match has to share a certain number of pairs
with its template, so it holds at least one of a few chosen pairs; texts without
any are dismissed. In the others lines, paragraphs and the whole text are
compared, and then windows of the template's length around the chosen pairs, so
that a notice is found among other words as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEAST = 0.8

# Licence texts and the usual one-line notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY '
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
        "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
        "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
        "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
        "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE "
        'COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
        "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
        "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF "
        "SUCH DAMAGE.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the name of the "
        "copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
        'HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
        "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
        "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
        "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
        "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
        "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 2 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
        "be held liable for any damages arising from the use of this software. Permission is granted to anyone to "
        "use this software for any purpose, including commercial applications, and to alter it and redistribute "
        "it freely, subject to the following restrictions: 1. The origin of this software must not be "
        "misrepresented; you must not claim that you wrote the original software. If you use this software in a "
        "product, an acknowledgment in the product documentation would be appreciated but is not required. 2. "
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
        "original software. 3. This notice may not be removed or altered from any source distribution.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
]


WORD = re.compile(r"[^\W_]+")
BREAKS = (re.compile(r"\n[ \t\n\x0b\f\r]*\n"), re.compile(r"\n"))


def word_pairs(words: list[str]) -> set[tuple[str, str]]:
    """The distinct pairs of neighbouring words."""
    return set(zip(words, words[1:]))


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Where the whole text, its paragraphs and its lines start and end."""
    yield 0, len(text)
    for between in BREAKS:
        at = 0
        for found in between.finditer(text):
            yield at, found.start()
            at = found.end()
        yield at, len(text)


class Scanner:
    """Finds passages like the templates in one text after the other."""

    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        self.least, self.ratio = least, (2 - least) / least
        self.templates = []
        # By pair: the templates it was chosen for, and its places there.
        self.chosen: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for name, text in templates:
            words = WORD.findall(text.lower())
            pairs = word_pairs(words)
            # A match shares least / (2 - least) of the template's pairs, so it can't lack all of these. Long words are rare.
            many = int(len(pairs) * (1 - 1 / self.ratio) + 1e-9) + 1
            rare = set(sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))[:many])
            for at, pair in enumerate(zip(words, words[1:])):
                if pair in rare:
                    self.chosen[pair].append((len(self.templates), at))
            self.templates.append((name, len(words), pairs))
        self.first = {pair[0] for pair in self.chosen}

    def likeness(self, pairs: set, template: int) -> float:
        own = self.templates[template][2]
        return 2 * len(pairs & own) / (len(pairs) + len(own))

    def find(self, text: str) -> Iterator[tuple[str, str, float]]:
        """(passage, license, similarity) of each match; windows only where no line or paragraph matches."""
        words = WORD.findall(text.lower())
        if self.first.isdisjoint(words) or self.chosen.keys().isdisjoint(zip(words, words[1:])):
            return
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        hits = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.chosen]
        taken, seen = [], set()
        for start, end in passages(text):
            passage = text[start:end]
            own = WORD.findall(passage.lower()) if passage not in seen else []
            close = [i for i, t in enumerate(self.templates) if len(own) <= t[1] * self.ratio and t[1] <= len(own) * self.ratio]
            if close:
                pairs = word_pairs(own)
                similarity, name = max((self.likeness(pairs, i), self.templates[i][0]) for i in close)
                if similarity >= self.least:
                    yield passage, name, similarity
                    seen.add(passage)
            if passage in seen:
                taken.append((start, end))

        windows = {(t, max(i - at, 0)) for i in hits for t, at in self.chosen[words[i], words[i + 1]]}
        found = []
        for t, at in windows:
            name, n, own = self.templates[t]
            pairs = word_pairs(words[at : at + n])
            similarity = self.likeness(pairs, t)
            if similarity >= self.least:
                found.append((len(pairs & own), similarity, name, -at, n))
        # The match that explains most words counts where several overlap.
        for _, similarity, name, at, n in sorted(found, reverse=True):
            start, end = spans[-at][0], spans[min(n - at, len(spans)) - 1][1]
            if all(end <= a or b <= start for a, b in taken):
                taken.append((start, end))
                yield text[start:end], name, similarity


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """(doc_id, passage, license, similarity): each passage that matches a template, with the best match.

    A passage is a line, a paragraph, the whole text, or a stretch of words
    inside them. Of equally good matches the last licence by name counts.
    Documents without a match, null and empty texts give no row; repeated rows
    give their matches each. Nothing is shuffled or joined.
    """
    fields = [T.StructField("passage", T.StringType()), T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            found = [(i, *match) for i, text in enumerate(texts) if text for match in scanner.find(text)]
            if found:
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)], ["doc_id", *(f.name for f in fields)])

    return docs.select("doc_id", "text").mapInArrow(search, T.StructType([docs.schema["doc_id"], *fields]))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices found in the documents, with the passage that holds them."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Licence texts, recognised from the sequence of their sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from prepflow.sources.readers import read_table

#: Identifiers of licence sentences and their wording.
SENTENCES = {
    "mit-named": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
    ],
    "as-is-software": [
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    ],
    "apache-named": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\")",
    ],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at"],
    "gpl3-named": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3"],
    "gpl-grant": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "mpl-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc-by-named": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-named": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-named": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: Licences and the sentences that make them up, in the order in which the rules are tried.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "as-is-software"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-named", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-named"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["mit-named"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-4.0", ["cc-by-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-named"]),
]

#: Every known sentence has one of these; texts without them are not taken apart.
MARKERS = r"licen[cs]|permi(?:ssion|tted)|warrant|redistribut|copyright"

_not_word = re.compile(r"[\W_]+")
_pieces = re.compile(r"\n|(?<=[.;:!?,])\s+")


def normalise(text: str) -> str:
    """Lower-case words with single spaces between them."""
    return _not_word.sub(" ", text.lower()).strip()


def _known() -> tuple[dict[str, str], set[str]]:
    """Identifiers by normalised sentence, and all beginnings of these sentences in whole words."""
    sentences = {normalise(s): name for name, wordings in SENTENCES.items() for s in wordings}
    starts = {s[:i] for s in sentences for i in range(1, len(s) + 1) if i == len(s) or s[i] == " "}
    return sentences, starts


_SENTENCES, _STARTS = _known()


def sentence_ids(text: str) -> list[tuple[str, int]]:
    """Identifiers of the known sentences in a text, each with the piece of text it starts in.

    A sentence may be wrapped over lines, but starts and ends at a line or punctuation border.
    """
    pieces = [p for p in map(normalise, _pieces.split(text)) if p]
    found, i = [], 0
    while i < len(pieces):
        whole, match, j = pieces[i], None, i + 1
        while whole in _STARTS:
            if whole in _SENTENCES:
                match = (_SENTENCES[whole], j)
            if j == len(pieces):
                break
            whole, j = f"{whole} {pieces[j]}", j + 1
        if match:
            found.append((match[0], i))
        i = match[1] if match else i + 1
    return found


def find_licences(text: str | None) -> list[str]:
    """Licences of a text in order of appearance: at each known sentence the first rule that fits."""
    names = [name for name, _ in sentence_ids(text)] if text else []
    found, i = [], 0
    while i < len(names):
        rule = next((r for r in RULES if names[i : i + len(r[1])] == r[1]), None)
        if rule:
            found.append(rule[0])
        i += len(rule[1]) if rule else 1
    return found


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences named or quoted in every text: id, ``licences`` and ``n_sentences``.

    ``licences`` lists each licence once, in order of appearance; it is empty for NULL texts and
    texts without a licence.  ``n_sentences`` counts the known sentences, also those that fit no
    rule.  Every input row gives one row, and whole texts are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = pc.fill_null(pc.match_substring_regex(batch.column(1), MARKERS, ignore_case=True), False)
            licences, counts = [[] for _ in range(len(batch))], [0] * len(batch)
            for i in pc.indices_nonzero(marked).to_pylist():
                text = batch.column(1)[i].as_py()
                licences[i], counts[i] = list(dict.fromkeys(find_licences(text))), len(sentence_ids(text))
            columns = [batch.column(0), pa.array(licences, pa.list_(pa.string())), pa.array(counts, pa.int64())]
            yield pa.record_batch(columns, [id_column, "licences", "n_sentences"])

    rows = documents.select(id_column, text_column)
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, licences array<string>, n_sentences long")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in every document."""
    return scan_licences(read_table(spark, folder, "documents"))

"""License scans by conditional compression.

Text that repeats a template compresses well with that template as a raw
zstandard dictionary.  Blocks of words that share enough three-word sequences with
any template are candidates: each is compressed with every template, and the
templates are ranked by the bytes they save.  The first whose wording agrees names
the notice: few words may differ, and none that names a license or its version.
Found notices are taken out and the rest is scanned again.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. ")
_BSD_END = "This software is provided by the copyright holders and contributors \"as is\""


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for code, name, versions in (("GPL", "", "1.0 2.0 3.0"), ("LGPL", "Lesser ", "2.1 3.0"), ("LGPL", "Library ", "2.0"),
                                 ("AGPL", "Affero ", "3.0")):
        for full in versions.split():
            title, version = f"GNU {name}General Public License", full.removesuffix(".0")
            free = "This program is free software: you can redistribute it and/or modify it under the terms of the "
            yield f"{code}-{full}-only", f"This work is licensed under the {title}, version {version}."
            yield f"{code}-{full}-or-later", f"This work is licensed under the {title}, version {version} or later."
            yield f"{code}-{full}-only", (f"{free}{title} version {version} as published by the Free Software "
                                          "Foundation.")
            yield f"{code}-{full}-only", (f"{free}{title} as published by the Free Software Foundation, version "
                                          f"{version} of the License.")
            yield f"{code}-{full}-or-later", (f"{free}{title} as published by the Free Software Foundation, either "
                                              f"version {version} of the License, or (at your option) any later "
                                              "version.")


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            title = "-".join(names[x] for x in code.split("-"))
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            yield f"CC-{code}-{version}", (f"This work is licensed under a Creative Commons {title} {version} {scope} "
                                           "License.")


#: License notices by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written "
                     "permission. " + _BSD_END),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons_notices(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?[0-9]+(\.[0-9]+)*")
_NAMES = set("affero lesser gpl lgpl agpl mit apache mozilla bsd isc boost later only noncommercial sharealike "
             "noderivatives nc sa nd".split())


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


@lru_cache(4)
def _prepared(templates: tuple[tuple[str, str], ...]) -> tuple[list[tuple], dict]:
    """Name, words and compressor of each template, and the places of all three-word sequences."""
    prepared = [(name, _words(text), zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
        " ".join(_words(text)).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
        for name, text in templates]
    if any(len(words) < 3 for _, words, _ in prepared):
        raise ValueError("a template needs three words or more")
    places = defaultdict(list)
    for number, (_, words, _) in enumerate(prepared):
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append((number, i))
    return prepared, dict(places)


def names_license(words: list[str], i: int) -> bool:
    """Whether a word tells licenses apart: part of a name, or a version number but not that of a list item."""
    if _VERSION.fullmatch(words[i]):
        return "." in words[i] or words[i][0] == "v" or words[max(i - 1, 0)] in {"version", "v", "gpl", "lgpl", "agpl"}
    return words[i] in _NAMES or words[i:i + 2] == ["library", "general"]


def compare_wording(own: list[str], template: list[str]) -> tuple[int, int, int, int] | None:
    """First word and end of a notice, template words it lacks, and words that are not the template's.

    None if nothing matches or a word that names a license differs.
    """
    matches = [m for m in SequenceMatcher(None, own, template, False).get_matching_blocks() if m.size]
    while matches and matches[0].size == 1:  # a lone word at either end matches by chance
        matches.pop(0)
    while matches and matches[-1].size == 1:
        matches.pop()
    if not matches:
        return None
    first, end = matches[0].a, matches[-1].a + matches[-1].size
    missing = set(range(len(template))) - {m.b + k for m in matches for k in range(m.size)}
    added = set(range(first, end)) - {m.a + k for m in matches for k in range(m.size)}
    if any(names_license(template, i) for i in missing) or any(names_license(own, i) for i in added):
        return None
    return first, end, len(missing), len(added)


def _candidates(own: list[str], prepared: list[tuple], places: dict, slack: list[int]) -> list[list[tuple]]:
    """Blocks where notices may stand: for each, the first word, end and number of all templates that fit there."""
    shared: dict[int, Counter] = defaultdict(Counter)
    for i, three in enumerate(zip(own, own[1:], own[2:])):
        for number, j in places.get(three, ()):
            shared[number][i - j] += 1
    spots = []
    for number, starts in shared.items():
        size, most = len(prepared[number][1]), slack[number]
        # each differing word breaks three sequences at most
        spots += [(start, start + size, number) for start in starts
                  if sum(starts.get(start + k, 0) for k in range(-most, most + 1)) >= size - 2 - 3 * most]
    blocks: list[list[tuple]] = []
    reach = 0
    for spot in sorted(spots):
        if not blocks or spot[0] >= reach:
            blocks.append([])
        blocks[-1].append(spot)
        reach = max(reach, spot[1])
    return blocks


def _best_template(own: list[str], block: list[tuple], prepared: list[tuple], slack: list[int]) -> tuple | None:
    """Template, share saved, first word, end, missing and added words of the notice that compresses a block best."""
    raw = " ".join(own[max(block[0][0], 0):max(end for _, end, _ in block)]).encode("utf-8", "replace")
    size = len(zstandard.ZstdCompressor(level=3).compress(raw))
    ranked = sorted(((size - len(packer.compress(raw)), len(words), number)
                     for number, (_, words, packer) in enumerate(prepared)), reverse=True)
    for saved, _, number in ranked:
        found = []
        for start, end, of in block:
            a = max(start - slack[number], 0)
            match = compare_wording(own[a:end + slack[number]], prepared[number][1]) if of == number else None
            if match and match[2] + match[3] <= slack[number] and all(own[a + match[0]:a + match[1]]):
                found.append((match[2] + match[3], a + match[0], a + match[1], *match[2:]))
        if found:
            return number, saved / size, *min(found)[1:]
    return None


def scan_text(text: str | None, templates: tuple[tuple[str, str], ...],
              max_difference: float = 0.1) -> list[tuple[str, int, int, float, int, int]]:
    """License, first and last line, share saved, missing and added words of each notice in a text."""
    if not text:
        return []
    prepared, places = _prepared(templates)
    slack = [int(max_difference * len(words)) for _, words, _ in prepared]
    own, at = [], []
    for i, line in enumerate(text.split("\n")):
        words = _words(line)
        own += words
        at += [i] * len(words)
    out: list[tuple] = []
    blocks = _candidates(own, prepared, places, slack)
    while blocks:
        found = [x for x in (_best_template(own, block, prepared, slack) for block in blocks) if x]
        for number, saved, a, b, missing, added in found:
            if all(own[a:b]):
                out.append((a, (prepared[number][0], at[a], at[b - 1], saved, missing, added)))
                own[a:b] = [""] * (b - a)  # taken out; what is left is scanned again
        blocks = _candidates(own, prepared, places, slack) if found else []
    return [match for _, match in sorted(out)]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per license notice found in the texts.

    Returns ``doc_id``, ``license``, ``first_line`` and ``last_line`` (from 0),
    ``saved`` (the share of the block's compressed size that the template saves),
    ``missing_words`` and ``added_words``.  Null and empty texts have no notices;
    repeated rows are scanned and reported each.  Templates have three words or more.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    templates = tuple(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *x) for i, t in zip(batch["doc_id"], batch["text"]) for x in scan_text(t, templates)]
            yield pd.DataFrame(rows, columns=names)

    schema = (f"doc_id {kind}, license string, first_line int, last_line int, saved double, "
              "missing_words int, added_words int")
    names = [x.split()[0] for x in schema.split(", ")]
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(scan, schema))

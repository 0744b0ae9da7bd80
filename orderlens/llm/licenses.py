"""License notices in documents, found by compressing text with each notice as dictionary.

Text that repeats a notice compresses much better once the compressor knows the notice. The wording
around license words is compressed with each notice as a raw zstandard dictionary, and the
notices are ranked by the bytes they save. In this order they are compared with the wording, until
the license word stands in one that is there but for a few words, and with all words that tell
licenses apart. Each license word has a block of its own, as wide as a notice can reach, so a text
may hold any number of notices.
"""

from __future__ import annotations

import bisect
import difflib
import functools
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from orderlens.llm.text_batches import filled, text_slices

_GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
_GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
#: The forms in which source files name a GNU license, with and without later versions.
_GNU_FORMS = [
    "This work is licensed under the GNU {} Public License, version {}.",
    _GNU_TERMS + " {} Public License as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version.",
    _GNU_TERMS + " {} Public License as published by the Free Software Foundation, version {}.",
    _GNU_TERMS + " {} Public License, version {}, as published by the Free Software Foundation.",
]
_CREATIVE_COMMONS = [
    ("CC-BY", "Attribution"),
    ("CC-BY-SA", "Attribution-ShareAlike"),
    ("CC-BY-NC", "Attribution-NonCommercial"),
    ("CC-BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
]
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
#: The conditions of the BSD licenses; the first two make the 2-clause license.
_BSD_CONDITIONS = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
]
#: Identifiers that source files state in a tag.
_TAGGED = [
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "BSL-1.0", "CC0-1.0", "Unlicense",
    *(name for name, _, _ in _GNU),
]
#: Notices by SPDX identifier: short statements, standard headers and the opening words of the license texts.
NOTICES = [
    *((name, form.format(kind, version)) for name, kind, version in _GNU for form in _GNU_FORMS),
    *(
        (f"{name}-{version}", f"This work is licensed under a Creative Commons {kind} {version} {region} License.")
        for name, kind in _CREATIVE_COMMONS
        for version, region in (("4.0", "International"), ("3.0", "Unported"))
    ),
    *(
        (f"{name}-{version}", f"Licensed under {name.replace('-', ' ', 1)} {version}.")
        for name, _ in _CREATIVE_COMMONS
        for version in ("4.0", "3.0")
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    ("BSD-2-Clause", _BSD_OPENING),
    ("BSD-3-Clause", " ".join([_BSD_OPENING, *_BSD_CONDITIONS])),
    ("BSD-3-Clause", " ".join([_BSD_OPENING, *(f"{i}. {text}" for i, text in enumerate(_BSD_CONDITIONS, 1))])),
    (
        "ISC",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
    ),
    *((name, f"SPDX-License-Identifier: {name}") for name in _TAGGED),
    *((name, f"SPDX-License-Identifier: {name}-{suffix}") for name, _, _ in _GNU for suffix in ("only", "or-later")),
]
LICENSE_WORDS = r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|creative commons|\bcc.by"
#: Words that tell one license from another; none of them may differ.
TELLING = re.compile(
    r"\d|^(mit|apache|gnu|general|lesser|affero|cc|by|nc|sa|nd|mozilla|attribution|sharealike|noncommercial"
    r"|noderivatives|commercial|deal|distribute|redistribution|endorse|unencumbered|waived|boost|not"
    r"|spdx|identifier|a?l?gpl|bsd|isc|mpl|bsl|unlicense)$"
)
#: What takes a notice back when it stands right before it, with a few words between at most.
DENIAL = re.compile(r"(?i)(?:\b(?:not(?!\s+only)|never|cannot)|n['\u2019]t)\s+(?:\w+\s+){0,3}$")
MAX_DIFFERENT = 0.2
_ASKED = re.compile(LICENSE_WORDS)
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")


def _wording(text: str) -> list[str]:
    """Words in lower case; spellings of one word or version number become the same."""
    lower = (w.lower().removesuffix(".0") for w in _WORD.findall(text))
    return ["version" if w == "v" else w.replace("licence", "license") for w in lower]


_WORDINGS = [_wording(text) for _, text in NOTICES]
_NEEDED = [{w for w in asked if TELLING.search(w) or w == "license"} for asked in _WORDINGS]
#: Words on each side of a license word that may belong to the same notice.
_REACH = math.ceil(max(map(len, _WORDINGS)) * (1 + MAX_DIFFERENT))


@functools.cache
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    def with_notice(asked: list[str]) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(" ".join(asked).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=19, dict_data=known)

    return zstandard.ZstdCompressor(level=19), [with_notice(asked) for asked in _WORDINGS]


def _compared(asked: list[str], held: list[str], place: int) -> tuple[int, int, str] | None:
    """Where ``held`` has the notice ``asked`` around the word at ``place``, and the differences.

    The place found is that of the notice's first word and the one behind its last.
    """
    allowed = int(MAX_DIFFERENT * len(asked))
    # So many words in a row are the same at least, if no more than the allowed ones differ.
    least = -(-(len(asked) - allowed) // (allowed + 1))
    ranges = [(0, len(held))]
    matcher = difflib.SequenceMatcher(None, asked, held, autojunk=False)
    while ranges:
        low, high = ranges.pop()
        a, b, size = matcher.find_longest_match(0, len(asked), low, high)
        if size < least:
            continue
        ranges += [(b + size, high), (low, b)]
        if not b - a - allowed <= place < b - a + len(asked) + allowed:
            continue
        start = max(0, b - a - allowed)
        near = held[start : b - a + len(asked) + allowed]
        missing, extra, different = [], [], 0
        steps = difflib.SequenceMatcher(None, asked, near, autojunk=False).get_opcodes()
        same = [s for s in steps if s[0] == "equal"]
        for tag, i, j, k, m in steps:
            if tag == "equal":
                continue
            # Before and after the notice, only words in the place of missing ones count.
            if i == 0:
                k = max(k, m - j)
            elif j == len(asked):
                m = min(m, k + j - i)
            missing += asked[i:j]
            extra += near[k:m]
            different += max(j - i, m - k)
        first, behind = start + same[0][3], start + same[-1][4]
        told = "license" in missing or any(TELLING.search(w) for w in missing + extra)
        if different <= allowed and first <= place < behind and not told:
            return first, behind, " ".join([*(f"-{w}" for w in missing), *(f"+{w}" for w in extra)])
    return None


@functools.lru_cache(maxsize=10_000)
def match_block(block: str, place: int) -> tuple[str, int, str, int, int] | None:
    """The license granted around the word at ``place``, the bytes its notice saves, the differences, and its place.

    Differences are the notice's missing words (``-``) and words in their place (``+``); text
    before and after the notice doesn't count. The place is that of its first word and the one
    behind its last.
    """
    held = block.split(" ")
    present = set(held)
    possible = [i for i, needed in enumerate(_NEEDED) if needed <= present]
    if not possible:
        return None
    alone, with_notice = _compressors()
    data = block.encode()
    plain = len(alone.compress(data))
    saved = {i: plain - len(with_notice[i].compress(data)) for i in possible}
    for i in sorted(possible, key=lambda i: (-saved[i], i)):
        if found := _compared(_WORDINGS[i], held, place):
            return NOTICES[i][0], saved[i], found[2], found[0], found[1]
    return None


def notices_in(text: str) -> Iterator[tuple[str, int, int, int, str]]:
    """License, start, end, bytes saved and differences of each notice in a text.

    Notices may run over several lines, with comment signs between them. Each license word is
    judged in a block of the words around it, as far as a notice can reach; words of the notice
    before belong to that one alone. A denied notice ("not licensed under ...") is none.
    """
    places = [m.span() for m in _WORD.finditer(text)]
    starts = [a for a, _ in places]
    free = 0
    for asked in _ASKED.finditer(text):
        at = bisect.bisect_right(starts, asked.start()) - 1
        if at < free:
            continue
        low, high = max(free, at - _REACH), min(len(places), at + _REACH)
        held = _wording(text[starts[low] : places[high - 1][1]])
        found = match_block(" ".join(held), at - low)
        if found:
            name, saved, differences, first, behind = found
            start, end, free = starts[low + first], places[low + behind - 1][1], low + behind
            if not DENIAL.search(text, max(0, start - 80), start):
                yield name, start, end + (text[end : end + 1] in set(".;!?")), saved, differences


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices in all texts, one row each.

    ``doc_id``, ``license`` (SPDX identifier), ``start`` and ``end`` (characters), ``saved_bytes``
    and ``differences`` in wording. Null and empty texts hold none; repeated rows repeat theirs.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = filled(part["text"])
            part = part.filter(pc.match_substring_regex(texts, LICENSE_WORDS))
            pairs = zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True)
            rows = [(doc_id, *found) for doc_id, text in pairs for found in notices_in(text)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        + [("saved_bytes", pa.int64()), ("differences", pa.string())]
    )
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, start long, end long, saved_bytes long, differences string"
    )

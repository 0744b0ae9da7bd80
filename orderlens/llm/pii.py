"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed rules find the plain forms. A character tagger, trained on labelled spans, adds forms
that the rules don't know, such as phone numbers without a country code. Every form holds a
digit or an at sign, written out or not, so only windows around those are tagged. Windows
overlap by half; spans that a window's edge cut are joined with their rest from the next one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tagger import Tagger
from orderlens.llm.text_batches import filled, text_slices

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 64
SAMPLE_DOCUMENTS = 1_000
TRAINING_WINDOWS = 6_000
WINDOWS_AT_ONCE = 512

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = [re.compile(r"[0-9@]+"), re.compile(r"at[\x20)\]]+[A-Za-z0-9-]+\.[A-Za-z]")]

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        parts, begins = run.group().split("."), [run.start()]
        for part in parts:
            begins.append(begins[-1] + len(part) + 1)
        i = 0
        while i + 3 < len(parts):
            if all(parts[i : i + 4]):
                if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in parts[i : i + 4])):
                    yield "ip", begins[i], begins[i + 4] - 1
                i += 4
            else:
                i += 1


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and then start."""
    spans = [*_emails(text), *_ips(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(d := _digits(match.group())) <= 19 and passes_luhn(d):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return spans


#: Symbols of the tagger: 0 pads, 1 is any digit, 2 any character beyond ASCII; letters lose their case.
_SYMBOLS = np.array([0] + [1 if 48 <= c <= 57 else ord(chr(c).lower()) for c in range(1, 128)] + [2], np.int64)


def symbols(windows: list[str]) -> np.ndarray:
    """Windows of text as rows of symbols."""
    codes = np.frombuffer("".join(w.ljust(WINDOW, "\0") for w in windows).encode("utf-32-le"), np.uint32)
    return _SYMBOLS[np.minimum(codes, 128)].reshape(-1, WINDOW)


def _made_up(kind: str, rng: np.random.Generator) -> str:
    """An invented value of a kind, in a plain or an unusual form; ``other`` is harmless."""

    def number(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def word(low: int = 2, high: int = 9) -> str:
        return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(low, high)))

    if kind == "email":
        local, domain = word() + rng.choice(["", ".", "_"]) + word() + number(rng.integers(0, 3)), f"{word()}.{word(2, 4)}"
        return local + rng.choice(["@", "@", " at ", "(at)", " (at) ", "[at]", " @ "]) + rng.choice(["", "mail."]) + domain
    if kind == "ip":
        return ".".join(map(str, rng.integers(0, 256, 4)))
    if kind == "card":
        digits = number(15)
        digits = next(digits + c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["", "", " ", "-", "."]).join(digits[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        a, b, c = number(3), number(3), number(4)
        forms = [f"+{number(1)} ({a}) {b}-{c}", f"+{number(2)} {a} {b}{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"0{a}/{b}{c}"]
        return rng.choice(forms)
    forms = [number(rng.integers(1, 8)), f"{number(2)}.{number(1)}", f"20{number(2)}-0{number(1)}-1{number(1)}"]
    forms += [f"{number(1)}.{number(1)}.{number(2)}", f"{word()}={word()}{number(5)}{word()}", f"{number(2)}:{number(2)}"]
    forms += [f"{number(3)},{number(3)}.{number(2)}", f"{word().upper()}{number(3)}{word().upper()}{number(2)}", number(20)]
    return rng.choice(forms)


def labelled_windows(fragments: list[str], n: int = TRAINING_WINDOWS, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and their tags: invented values set into fragments of real text.

    Tags are 0 outside, 2k + 1 on the first character of a span of kind k and 2k + 2 on the rest.
    Spans that the rules find in a fragment are labelled as well.
    """
    rng = np.random.default_rng(seed)
    fragments = [f for f in fragments if f] or ["the "]
    windows, tags = [], np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        kind = rng.choice([*KINDS, "other", ""], p=[0.18, 0.1, 0.16, 0.26, 0.2, 0.1])
        left, right = (fragments[i] for i in rng.integers(0, len(fragments), 2))
        left = left[: rng.integers(0, WINDOW - 8)] + rng.choice([" ", " ", "\n", ": "])
        value = _made_up(kind, rng) if kind else ""
        window = (left + value + rng.choice([" ", " ", ". ", ", ", "\n"]) + right)[:WINDOW]
        found = [] if kind in ("", "other") else [(kind, len(left), min(WINDOW, len(left) + len(value)))]
        found += [s for s in rule_spans(window) if s[2] <= len(left) or s[1] >= len(left) + len(value)]
        for name, start, end in found:
            if start < WINDOW:
                tags[row, start:end] = 2 * KINDS.index(name) + 2
                tags[row, start] -= 1
        windows.append(window)
    return symbols(windows), tags


def _plausible(kind: str, value: str) -> bool:
    digits = _digits(value)
    if kind == "email":
        return "." in value and re.search(r"@|\bat\b", value) is not None and "\n" not in value
    if kind == "ip":
        return any(rule_spans(value)[:1])
    if re.search(r"[A-Za-z\n]", value) or value == digits and kind == "phone":
        return False
    return 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


@dataclass
class PersonalDataFinder:
    """The rules and the tagger together."""

    tagger: Tagger

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text, the spans of the rules and those that the tagger adds."""
        half, places = WINDOW // 2, []
        for i, text in enumerate(texts):
            signs = [m.span() for sign in _SIGNS for m in sign.finditer(text)]
            cells = {k for a, b in signs for k in range(a // half, (b - 1) // half + 1)}
            places += [(i, k * half) for k in sorted(cells | {k - 1 for k in cells if k})]
        tagged: list[list[Span]] = [[] for _ in texts]
        for begin in range(0, len(places), WINDOWS_AT_ONCE):
            some = places[begin : begin + WINDOWS_AT_ONCE]
            tags = self.tagger.decode(symbols([texts[i][a : a + WINDOW] for i, a in some]))
            for row in np.flatnonzero(tags.any(axis=1)):
                i, a = some[row]
                tagged[i] += [(kind, a + s, a + e) for kind, s, e in _tagged_spans(tags[row])]
        return [self._reconciled(text, rule_spans(text), spans) for text, spans in zip(texts, tagged, strict=True)]

    @staticmethod
    def _reconciled(text: str, base: list[Span], tagged: list[Span]) -> tuple[list[Span], list[Span]]:
        """Join the parts of a span from overlapping windows; keep what overlaps nothing better."""
        joined: list[Span] = []
        for kind, start, end in sorted(tagged, key=lambda s: (KINDS.index(s[0]), s[1], s[2])):
            if joined and joined[-1][0] == kind and start < joined[-1][2]:
                joined[-1] = (kind, joined[-1][1], max(end, joined[-1][2]))
            else:
                joined.append((kind, start, end))
        taken, added = sorted((s[1], s[2]) for s in base), []
        for kind, start, end in sorted(joined, key=lambda s: (s[1] - s[2], s[1])):
            value = text[start:end]
            start, end = end - len(value.lstrip()), start + len(value.rstrip())
            if _plausible(kind, text[start:end]) and all(end <= a or b <= start for a, b in taken):
                added.append((kind, start, end))
                taken.append((start, end))
        return base, added


def _tagged_spans(tags: np.ndarray) -> Iterator[Span]:
    """Runs of one kind's tags; a first-character tag begins a new run."""
    kinds = (tags + 1) // 2
    begins = (kinds > 0) & ((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1))
    for start in np.flatnonzero(begins):
        end = start + 1
        while end < len(tags) and kinds[end] == kinds[start] and not begins[end]:
            end += 1
        yield KINDS[kinds[start] - 1], int(start), int(end)


def train_finder(docs: DataFrame) -> PersonalDataFinder:
    """Train the tagger on labelled windows over fragments of up to ``SAMPLE_DOCUMENTS`` documents."""
    piece = F.expr(f"transform(sequence(0, 3), i -> substring(text, cast(length(text) * i / 4 as int) + 1, {WINDOW}))")
    rows = docs.select("doc_id", piece.alias("pieces")).where("pieces IS NOT NULL")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "pieces").limit(SAMPLE_DOCUMENTS).collect()
    x, y = labelled_windows([p for row in rows for p in row["pieces"]])
    return PersonalDataFinder(Tagger(len(_SYMBOLS), 2 * len(KINDS) + 1).fit(x, y))


def _ordered(spans: Iterable[Span]) -> str:
    ranked = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ranked)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text, one row per row of ``docs``.

    ``doc_id``; the number of spans the rules find by kind (``n_email`` and so on);
    ``base_sha256`` of those spans written as ``kind:start:end``; and ``spans``, all spans
    written so, with those of the tagger. Offsets count characters. Null texts count as empty.
    """
    finder = docs.sparkSession.sparkContext.broadcast(train_finder(docs))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = finder.value.find(filled(part["text"]).to_pylist())
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(_ordered(base).encode()).hexdigest() for base, _ in found]
            spans = [_ordered(base + added) for base, added in found]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *counts, pa.array(digests), pa.array(spans)], names=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    schema = ", ".join(["doc_id long", *(f"n_{kind} long" for kind in KINDS), "base_sha256 string", "spans string"])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    All columns and rows stay; null texts stay null.
    """
    finder = docs.sparkSession.sparkContext.broadcast(train_finder(docs))

    def masked(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: s[1:]):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = filled(part["text"]).to_pylist()
            clean = [masked(t, base + added) for t, (base, added) in zip(texts, finder.value.find(texts), strict=True)]
            column = pc.if_else(pc.is_null(part["text"]), None, pa.array(clean, part["text"].type))
            yield part.set_column(part.schema.get_field_index("text"), "text", column)

    return docs.mapInArrow(run, docs.schema)

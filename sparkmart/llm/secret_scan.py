"""Find secrets in texts: known formats, and literals that reach a variable with a sensitive name.

Besides three fixed patterns, the scan reads assignments in source and configuration syntax
(``NAME=value``, ``name: value``, ``"name": "value"``, ``name := "a" + other``) as name-literal pairs. A
name that is assigned another name takes over its literal, so a constant counts by where it ends up. Whole texts are
read, however long.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "named")
#: What a sensitive name contains, with how much each says about its literal.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 2.5, "secret": 3.0, "private_key": 3.0, "privatekey": 3.0,
    "api_key": 3.0, "apikey": 3.0, "access_key": 3.0, "accesskey": 3.0, "token": 2.5, "credential": 2.5, "auth": 1.5,
    "signature": 1.0, "cookie": 1.0, "session": 1.0, "key": 1.0,
}
MIN_LITERAL = 8
MIN_SCORE = 5.0
_OPERATOR = re.compile(r"[:=]")
_NAME = re.compile(r"""([A-Za-z_][\w.-]{0,63})["']?\]?$""")
_LITERAL = re.compile(r"""(?:[:=]=?|=>)[\x20\t]*+""")
_INSIDE = r"""[^\n=:"'\[\]<>]"""
_BRACKETS = rf"[\[<]{_INSIDE}*+[\]>]"
for _ in range(3):
    _BRACKETS = rf"[\[<](?:{_INSIDE}|{_BRACKETS})*+[\]>]"
#: A type between a name and the ``=`` of its declaration, as in ``name: str | None = "value"``.
_TYPE = re.compile(rf":(?!:)[\x20\t]*+(?:[\w.?&*]|::|{_BRACKETS}|[\x20\t]*+[|&][\x20\t]*+)++[\x20\t]*+(?==(?![=>]))")
#: A string with its prefix and quotes, a name, or bare text up to a blank, as configuration files have it.
_VALUE = re.compile(
    r"""[rbfuRBFU]{0,2}(?:"{3}((?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\.|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\n\\]|\\.)*+)"|'((?:[^'\n\\]|\\.)*+)')"""
    r"""|([A-Za-z_][\w.]*+)(?=[\s+,;()\[\]{}]|$)|([^\s"'`,;()\[\]{}]+)""",
    re.DOTALL,
)
_NAMED = 5
_PLUS = re.compile(r"[\x20\t]*+\+[\x20\t]*+")
_FIELDS = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_named long"


class Span(NamedTuple):
    """A finding: code points from ``start`` to before ``end``."""

    start: int
    kind: int
    end: int


def known_formats(text: str) -> list[Span]:
    """Assignments to five well-known names, access key ids and long hexadecimal strings."""
    out = []
    if "=" in text or ":" in text:
        out += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_LITERAL]
    if "AKIA" in text:
        out += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    out += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(out)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int]], list[str]]]:
    """(name, literal ranges, other names) of each assignment; a right side may join parts with ``+``."""
    declared: dict[int, str] = {}
    for operator in _OPERATOR.finditer(text):
        at = end = operator.start()
        owner = declared.pop(at, None)
        if owner is None and at and text[at - 1] in ":=!<>":
            continue
        while end and text[end - 1] in " \t":
            end -= 1
        name = _NAME.search(text, max(0, end - 72), end)
        if name and (typed := _TYPE.match(text, at)):
            declared[typed.end()] = name[1]
            continue
        # What stands before the sign may be a type or, as in ``db: pwd=value``, a name, so both count.
        owners = [o for o in (owner, name and name[1]) if o]
        sign = _LITERAL.match(text, at)
        if not owners or sign is None:
            continue
        literals, names, place = [], [], sign.end()
        while value := _VALUE.match(text, place):
            if value[_NAMED] is not None:
                names.append(value[_NAMED])
                if text[value.end() : value.end() + 1].isspace() or value.end() == len(text):
                    literals.append(value.span(_NAMED))
            else:
                literals.append(value.span(value.lastindex))
            joined = _PLUS.match(text, value.end())
            if joined is None:
                break
            place = joined.end()
        if literals or names:
            for owner in owners:
                yield owner, literals, names


def strength(literal: str) -> float:
    """Bits per character of a literal that could be a secret, else 0: too short, or letters only."""
    if len(literal) < MIN_LITERAL or literal.isalpha() or any(c.isspace() for c in literal):
        return 0.0
    n = len(literal)
    return -sum(c / n * math.log2(c / n) for c in Counter(literal).values())


def sensitivity(name: str) -> float:
    """The highest weight among the terms that the name contains."""
    plain = name.lower().replace("-", "_")
    return max((weight for term, weight in SENSITIVE.items() if term in plain), default=0.0)


def named_literals(text: str) -> list[Span]:
    """Literals whose own strength and most sensitive target name together reach the score.

    A name passes its sensitivity on to the names that it is assigned, wherever in the text their own values stand.
    """
    if "=" not in text and ":" not in text:
        return []
    holds: dict[str, list[tuple[int, int]]] = {}
    takes: dict[str, list[str]] = {}
    for name, literals, names in assignments(text):
        holds.setdefault(name, []).extend(literals)
        takes.setdefault(name, []).extend(names)
    score: dict[tuple[int, int], float] = {}
    reached: set[str] = set()
    for weight, name in sorted(((sensitivity(name), name) for name in holds), reverse=True):
        if not weight:
            break
        open_names = [name]
        while open_names:
            name = open_names.pop()
            if name not in reached:
                reached.add(name)
                open_names += takes.get(name, ())
                for span in holds.get(name, ()):
                    score.setdefault(span, weight)
    found = []
    for (start, end), weight in sorted(score.items()):
        strong = strength(text[start:end])
        if strong and weight + strong >= MIN_SCORE:
            found.append(Span(start, 3, end))
    return found


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Findings of the known formats, and all findings; a named literal inside a known one isn't repeated.

    A literal that goes on after a known format ends is a finding of its own, so that none of it is left.
    """
    base = known_formats(text)
    added = [s for s in named_literals(text) if not any(b.start <= s.start and s.end <= b.end for b in base)]
    return base, sorted(base + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its findings; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                base, spans = scan(text.as_py() or "")
                kinds = Counter(s.kind for s in spans)
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((doc, kinds[0], kinds[1], kinds[2], digest, _written(spans), kinds[3]))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            names = [field.split()[0] for field in _FIELDS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(run, _FIELDS)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each finding in ``text`` replaced by ``mark``; overlapping findings become one.

    All other columns and null texts stay as they are.
    """
    schema = docs.schema
    place = schema.fieldNames().index("text")

    def redacted(text: str) -> str:
        parts, done = [], 0
        for start, _, end in scan(text)[1]:
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            texts = pa.array([None if t is None else redacted(t) for t in column.to_pylist()], column.type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

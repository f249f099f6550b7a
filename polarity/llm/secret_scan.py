"""Finding credentials in text, source code and configuration.

Three fixed patterns (assignments to telling names, access-key ids and long hex
strings) are joined by a reader of assignments: it collects name-literal pairs
in the common source and configuration notations, follows constants that are
assigned on to other names, and scores each literal by the most sensitive name
it reaches and by how random it looks.  Strings may hold escapes, run over several
lines or be joined from parts, and a pair may be written as two attributes, one
with the name and one with the value.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.6
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "literal")

# How telling a part of a name is.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 0.9, "private": 0.7, "signing": 0.6, "auth": 0.6, "bearer": 0.8,
    "cert": 0.5, "key": 0.6, "salt": 0.6, "pass": 0.8,
}
# str; &'static str; string | null; Dict[str, str]
TYPE = (r"""(?:(?:&?'\w+|&?mut|dyn|readonly)[ \t]+)*"""
        r"""(?:[\w.&*?:<>()\[\]]|'(?=\w+[ \t]*[,>])|[ \t]*\|[ \t]*|,[ \t]*(?=[^=\n]{0,80}[\])>])){1,120}""")
# "text", 'text' and three quotes on each side, all with escapes, and after a prefix such as b or f.
# A string that ends in a single backslash, such as a folder's path, is read as it stands.
STRING = (r"""(?:[bBfFrRuUL@$]{1,2}(?=["']))?(?:"{3}(?P<double3>(?:[^"\\]|\\[\s\S]|"(?!""))*+)"{3}"""
          r"""|'{3}(?P<single3>(?:[^'\\]|\\[\s\S]|'(?!''))*+)'{3}"""
          r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'"""
          r"""|"(?P<double_as_is>[^"\n]*)"|'(?P<single_as_is>[^'\n]*)')""")
# The next part of a joined string: after an operator, or on the same line after a space.
JOINED = re.compile(r"""["']{1,3}(?:\s*(?:\+|\.\.?|&|\\(?=\n))\s*|[ \t]+)(?=[bBfFrRuUL@$]{0,2}["'])""" + STRING + r"(?![ \t]*[:=])")
ESCAPE = re.compile(r"\\([\s\S])")
# name = literal; name: literal; "name": literal; name := literal; name => literal; name: type = literal;
# name string = literal; and after var or const, where either word can be the name, name type = literal
PAIR = re.compile(
    r"""(?<![\w.$-])(?:(?P<declared>var|const)[ \t]+)?(?P<name>[A-Za-z_$][\w.$-]*)["'\]]{0,2}"""
    rf"""(?:[ \t]*:[ \t]*(?![ \t]){TYPE}(?=[ \t]*=[ \t]*["']|[ \t]+=[ \t])"""
    r"""|[ \t]+(?:\*?string|\[\]byte|(?(declared)\*?(?P<other>[A-Za-z_][\w.]*)|(?!)))(?=[ \t]*=))?"""
    r"""[ \t]*(?::=|=>|[:=])(?![=:])[ \t]*"""
    rf"""(?:{STRING}|(?P<bare>[^\s"',;#(){{}}\[\]]+))""")
# key="name" value="literal", and the same in other notations
NAMING, VALUED = {"key", "name", "id"}, {"value", "content", "default"}
BETWEEN = re.compile(r"""["'\s,]*""")
NAME = re.compile(r"[A-Za-z_$][\w.$-]*\Z")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """How sensitive a variable's name is, 0 to 1, by its most telling part."""
    parts = [p.lower() for p in PARTS.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in parts + pairs), default=0.0)


def randomness(value: str) -> float:
    """Bits per character over those of an even choice among 64, at most 1; 0 for fewer than 8 characters."""
    if len(value) < 8:
        return 0.0
    n = len(value)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(value).values()) / min(6.0, math.log2(n)))


def assignments(text: str) -> Iterator[tuple[int, int, list[str], str, bool]]:
    """``(start, end, names, value, is a name)`` of each assignment; in a chain, each name is the value of the one before.

    A joined string spans all its parts, with the quotes and operators between them.
    """
    at, told, told_end = 0, "", 0
    while m := PAIR.search(text, at):
        group = m.lastgroup or "bare"
        (start, at), value = m.span(group), m[group]
        if group != "bare":
            parts = [value]
            while more := JOINED.match(text, at):
                at = more.end(more.lastgroup)
                parts.append(more[more.lastgroup])
            value = ESCAPE.sub(r"\1", "".join(parts))
        if group == "bare" and value.endswith("=") and text[at:at + 1] in ("'", '"'):
            value, at = value[:-1], at - 1
        named = group == "bare" and bool(NAME.match(value))
        names = [x for x in (m["name"], m["other"]) if x]
        if told and names[0].lower() in VALUED and BETWEEN.fullmatch(text, told_end, m.start()):
            names.append(told)
        told, told_end = value if names[0].lower() in NAMING and len(value) <= 200 else "", at
        yield start, at, names, value, named
        if named:
            at = start


def literals(text: str) -> list[tuple[int, int, str, float]]:
    """``(start, end, name, score)`` of each assigned literal, under the most sensitive name that its value reaches."""
    found: list[tuple[int, int, list[str], str]] = []
    alias: dict[str, list[str]] = {}
    for start, end, targets, value, named in assignments(text):
        if named:
            alias.setdefault(value, []).extend(targets)
        found.append((start, end, targets, value))
    names = {name for _, _, targets, _ in found for name in targets}
    reached: dict[str, str] = {}

    def most_sensitive(name: str) -> str:
        if name not in reached:
            best, seen, todo = name, {name}, [name]
            while todo:
                for other in alias.get(todo.pop(), ()):
                    if other not in seen:
                        seen.add(other)
                        todo.append(other)
                        best = max(best, other, key=name_score)
            reached[name] = best
        return reached[name]

    out = []
    for start, end, targets, value in found:
        if value in names and value in alias:
            continue  # a reference to another name, not a literal
        chance = randomness(value)
        if not chance:
            continue
        name = max(map(most_sensitive, targets), key=name_score)
        score = name_score(name) * chance
        if score:
            out.append((start, end, name, score))
    return out


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[dict]:
    """All findings of one text, by start and then kind, as ``kind, start, end, name, score`` in code points."""
    found = [("assign", *m.span(), m[1], 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span(), None, 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span(), None, 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("literal", *x) for x in literals(text) if x[3] >= min_score]
    found.sort(key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return [dict(zip(("kind", "start", "end", "name", "score"), x)) for x in found]


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, findings)`` for every row of ``docs``, over its whole text.

    A finding has the kind (``assign``, ``access``, ``hex`` or ``literal``), the
    half-open span in code points, the name that the value is assigned to and a
    score; the value itself is not copied.  The first three kinds are found by
    pattern alone; ``min_score`` holds for literals.  A null text is empty and
    gives an empty list; other columns are ignored.  Repeated rows give a result
    each, and a table without rows gives none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("name", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text or "", min_score) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, findings array<struct<kind:string,start:long,end:long,name:string,score:double>>")

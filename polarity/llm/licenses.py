"""Finding licence statements in text and judging what they allow.

One Aho-Corasick automaton over plain words finds notice phrases and the tags
that announce a licence expression.  Expressions such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0`` are read by
a shunting-yard parser, with ``with`` binding closest, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.words import plain

# How much a licence restricts the use of a text: 0 not at all, 1 no use without permission.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "zlib": 0.1, "bsl": 0.1, "cc-by": 0.2,
    "lgpl": 0.4, "mpl": 0.4, "epl": 0.4, "cc-by-sa": 0.4,
    "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN = 0.5
# An exception lets other work be combined with a licensed one, as weaker licences do.
WITH_EXCEPTION = 0.4

# Notices that always count, and the label of each.
FIXED_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICES = FIXED_NOTICES | {
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc", "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0", "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa", "creative commons attribution noncommercial": "cc-by-nc",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "apache license": "apache", "mit license": "mit", "bsd license": "bsd", "isc license": "isc",
    "mozilla public license": "mpl", "eclipse public license": "epl", "boost software license": "bsl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain", "dedicated to the public domain": "public-domain",
}
# Words before an expression, and whether names that RESTRICTION lacks count after them.
TAGS = {"spdx license identifier": True, "license expression": True, "license": False}

FIELD = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
BINDS = {"or": 1, "and": 2, "with": 3}


def family(name: str) -> str | None:
    """The key of ``RESTRICTION`` that a licence identifier belongs to: the longest one that begins it."""
    parts = name.lower().rstrip("+").split("-")
    return next((key for n in range(len(parts), 0, -1) if (key := "-".join(parts[:n])) in RESTRICTION), None)


def to_postfix(text: str, at: int = 0) -> tuple[list[str], int]:
    """The licence expression at ``at`` in postfix order, and where it ends.

    The expression goes on as long as names and operators alternate.  An
    operator without a right side is left out, and so are parentheses without
    a partner.
    """
    out, waiting, end, want_name, depth = [], [], at, True, 0
    while m := TOKEN.match(text, at):
        token = m[1].rstrip(".")
        binds = BINDS.get(token.lower(), 0)
        if want_name:
            if token == "(":
                waiting.append(token)
                depth += 1
            elif binds or token == ")":
                break
            else:
                out.append(token)
                want_name, end = False, at + len(m[0]) - len(m[1]) + len(token)
        elif token == ")" and depth:
            while (top := waiting.pop()) != "(":
                out.append(top)
            depth, end = depth - 1, m.end()
        elif binds:
            while waiting and BINDS.get(waiting[-1], 0) >= binds:
                out.append(waiting.pop())
            waiting.append(token.lower())
            want_name = True
        else:
            break
        at = m.end()
    while want_name and waiting and out:
        if waiting.pop() != "(":  # the operator that lacks a right side
            break
    out += [x for x in reversed(waiting) if x != "("] if out else []
    return out, end


def evaluate(postfix: list[str]) -> tuple[list[str], float]:
    """The licences named in an expression, and the restriction that is left when the freest choices are taken."""
    labels, values = [], []
    for token in postfix:
        if token not in BINDS:
            key = family(token)
            labels.append(key or token.lower())
            values.append(RESTRICTION.get(key, UNKNOWN))
            continue
        right, left = values.pop(), values.pop()
        if token == "with":
            labels.pop()  # the exception is no licence of its own
            values.append(min(left, WITH_EXCEPTION))
        else:
            values.append(min(left, right) if token == "or" else max(left, right))
    return sorted(set(labels)), values[0] if values else 0.0


def build_automaton() -> ahocorasick.Automaton:
    """All notices and tags, each between spaces and with one character for each byte."""
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *TAGS]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def find_licenses(text: bytes | None, automaton: ahocorasick.Automaton) -> tuple[int, list[dict]]:
    """The number of plain words of a UTF-8 text, and its licence statements in order."""
    spaced = plain(text)
    words = spaced.split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    found, places, raw, number, at = [], None, "", 0, 0
    for end, phrase in automaton.iter(joined):
        start = end - len(phrase) - 1
        # Matches come by their ends, so a start can lie a few words before the one counted last.
        number += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
        at = start
        if phrase in NOTICES:
            label = NOTICES[phrase]
            found.append({"kind": "notice", "word": number, "phrase": phrase, "labels": [label],
                          "restriction": RESTRICTION[label]})
            continue
        if places is None:
            places, raw = [m.end() for m in re.finditer(rb"[^ ]+", spaced)], text.decode("latin-1")
        if not (field := FIELD.match(raw, places[number + phrase.count(" ")])):
            continue
        postfix, stop = to_postfix(raw, field.end())
        if postfix and (TAGS[phrase] or all(t in BINDS or family(t) for t in postfix)):
            labels, restriction = evaluate(postfix)
            found.append({"kind": "expression", "word": number, "phrase": raw[field.end():stop].strip(), "labels": labels,
                          "restriction": restriction})
    found.sort(key=lambda x: (x["word"], x["kind"], x["phrase"]))
    return len(words), found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, statements, restriction)`` for every row of ``docs``, over its whole text.

    Words are runs of ASCII letters, ASCII digits and other characters from
    U+0080 on, with A-Z lower-cased.  A statement is a ``notice`` phrase or an
    ``expression`` after a tag, at word number ``word`` (from 0), with its
    labels and the restriction that it leaves.  All statements of a document
    hold together, so the document has the greatest restriction among them, and 0
    without any.  A null text is empty; repeated rows each get a row, an empty
    table gives none, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("word", pa.int64()), ("phrase", pa.string()),
                               ("labels", pa.list_(pa.string())), ("restriction", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            found = [find_licenses(text.as_py(), automaton) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], kind)],
                ["doc_id", "n_words", "statements"])

    scanned = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, statements array<struct<kind:string,word:long,phrase:string,"
             "labels:array<string>,restriction:double>>")
    return scanned.withColumn("restriction", F.coalesce(F.array_max("statements.restriction"), F.lit(0.0)))

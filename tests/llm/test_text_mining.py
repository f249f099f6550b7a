"""Licence statements, periodic runs and collocations against brute force, with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from polarity.llm import licenses, queries, repeats
from polarity.llm.collocations import mine_collocations

DOCS = "doc_id long, text string, lang string, phrase string, a int"


# ---------------------------------------------------------------- licences

@pytest.mark.parametrize("expression, labels, restriction", [
    ("MIT", ["mit"], 0.1),
    ("(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0", ["cc-by", "gpl", "mit"], 0.2),
    ("MIT OR GPL-3.0+ AND CC-BY-NC-4.0", ["cc-by-nc", "gpl", "mit"], 0.1),
    ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", ["cc-by-nc", "gpl", "mit"], 0.9),
    ("GPL-2.0 with Classpath-exception-2.0 and Foo-1", ["foo-1", "gpl"], 0.5),
    ("Apache-2.0 AND", ["apache"], 0.1),
    ("((ISC OR (", ["isc"], 0.1),
])
def test_licence_expressions(expression, labels, restriction):
    text = f"# SPDX-License-Identifier: {expression}\nGPL-3.0 AND more".encode()
    _, found = licenses.find_licenses(text, licenses.build_automaton())
    assert [(f["kind"], f["word"]) for f in found][0] == ("expression", 0)
    assert (found[0]["labels"], found[0]["restriction"]) == (labels, restriction)


def test_licence_fields_need_known_names():
    automaton = licenses.build_automaton()
    read = lambda text: [f["labels"] for f in licenses.find_licenses(text, automaton)[1] if f["kind"] == "expression"]
    assert read(b'{"license": "Apache-2.0"}\nlicense = "MIT OR Apache-2.0"') == [["apache"], ["apache", "mit"]]
    assert read(b"Your license: revoked. License") == []


def test_license_statements_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["cc", "BY", "by", "General", "public", "license", "all", "rights", "reserved", "é", "nc", "MIT"]
    gaps = [" ", ". ", ", ", "\n", "  "]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "...", "cc by " * 30_000, "cc by", "cc by cc by"]
    rows = [(i, t, "en", "x", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:2], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.license_statements(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 2
    for row in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = {(i, label) for i in range(len(words)) for phrase, label in licenses.FIXED_NOTICES.items()
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()}
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    none = spark.createDataFrame([], DOCS)
    assert licenses.scan_licenses(none).count() == 0


# ---------------------------------------------------------------- periodic runs

def every_run(words, min_words=6, min_times=4):
    """All maximal runs by trying each period at each place."""
    found = []
    for period in range(1, len(words) // min_times + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            whole = words[start:end]
            if end > at and length >= max(min_words, min_times * period) and not any(
                    whole[p:] == whole[:-p] for p in range(1, period)):
                found.append((start, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_every_period_at_every_place():
    rng = random.Random(2)
    seen = 0
    for case in range(2000):
        words = rng.choices([b"a", b"b", b"c", b"d"][: rng.randrange(1, 5)], k=rng.randrange(80))
        if case % 2 and words:
            at, again = sorted(rng.choices(range(len(words)), k=2))
            words = words[:again] + words[at:again] * rng.randrange(5) + words[again:]
        expected = every_run(words)
        assert repeats.find_runs(words) == expected
        seen += len(expected)
    assert seen > 1000


def test_runs_of_odd_rows(spark):
    long = "x y z " * 40_000
    rows = [(1, None, "en", "", 0), (2, " \n\t", None, "", 0), (3, "no no no no no no stop", "en", "", 0), (4, long, "en", "", 0),
            (4, long, "en", "", 0), (None, "a b", "en", "", 0), (5, "so so " * 7, "en", "", 0)]
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.scan_runs(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(0, [], "a b"), (1, [], ""), (2, [], ""), (3, [(0, 6, 1)], "no stop"), (4, [(0, 120_000, 3)], "x y z"),
                   (4, [(0, 120_000, 3)], "x y z"), (5, [(0, 7, 1)], "so so")]
    assert repeats.scan_runs(spark.createDataFrame([], DOCS)).count() == 0


# ---------------------------------------------------------------- collocations

def every_phrase(rows, min_count, top):
    """The best phrases by counting all of them."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        n = sum(a for phrase, a in seen.items() if len(phrase) == 1)
        frequent = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= min_count}
        longer = Counter()
        for phrase, a in frequent.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) == 3 or 100 * longer[phrase] < 50 * a:
                score, k = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def chatter():
    """Texts with set phrases, ties, one frequent word and every kind of gap between words."""
    rng = random.Random(4)
    plain = [f"w{i}" for i in range(30)] + ["the"] * 30
    phrases = ["red hot iron", "big Bang", "é à ü", "so so so", "on and on"]
    rows = []
    for i in range(300):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(plain) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ", "]) for w in words)
        rows.append((i, text, ["en", "en", "fr", None][i % 4], "x", 1))
    return rows + rows[:30] + [(None, None, "en", None, None), (8, "", None, "x", 1), (9, "the " * 50_000, "xx", "x", 1)]


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 4), (10, 1)])
def test_collocations_equal_counting_everything(spark, chatter, min_count, top):
    got = mine_collocations(spark.createDataFrame(chatter, DOCS), min_count, top).collect()
    assert sorted(map(tuple, got)) == every_phrase([(r[2], r[1]) for r in chatter], min_count, top)


def test_collocations_of_an_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0

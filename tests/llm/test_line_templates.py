"""Recurring lines against the same rule in plain Python."""

import random
import re
from collections import defaultdict

from flightlens.llm import line_templates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def templates(line):
    words = ["<*>" if re.search("[0-9]", w) else w for w in WORD.findall(line)]
    if words:
        yield tuple(words)
    if len(words) > 5:
        for k in range(3, len(words)):
            yield (*words[:k], None, *words[k + 1:])


def expected(rows, least=10):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            for t in templates(line):
                holders[t].add(i)
    keep = lambda line: all(len(holders[t]) < least for t in templates(line))
    return {i: text and "\n".join(filter(keep, text.split("\n"))) for i, text in rows}


def texts_of(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in rows], "doc_id long, text string, _gone string, place int").repartition(3)
    out = line_templates.drop_recurring(docs, **options)
    assert out.columns == docs.columns
    return {r.doc_id: r.text for r in out.collect()}


def own_text(rng):
    return " ".join("".join(rng.choice("bcdfgh") for _ in range(9)) for _ in range(60))


def test_templates_equal_brute_force(spark):
    rng = random.Random(21)
    word = lambda: rng.choice(["a", "b", "7", "x1"])
    line = lambda: " ".join(word() for _ in range(rng.randint(0, 7)))
    rows = [(i, "\n".join([own_text(rng), *(line() for _ in range(6)), " \t"])) for i in range(60)] + [(90, None), (91, ""), (92, "\n\n")]
    want = expected(rows)
    assert sum(want[i] != t for i, t in rows) > 30 and sum("\n" in (t or "") for t in want.values()) > 30
    assert texts_of(spark, rows) == want


def test_short_notices_go_and_sentences_that_begin_alike_stay(spark):
    rng = random.Random(22)
    names = ["".join(rng.choice("aeioubdf") for _ in range(6)) for _ in range(12)]  # made up
    rows = [(i, "\n".join([own_text(rng), "Read more", f"It was a {name}", f"Welcome back dear {name} to our pages", own_text(rng)])) for i, name in enumerate(names)]
    for i, text in texts_of(spark, rows).items():
        lines = rows[i][1].split("\n")
        assert text == "\n".join([lines[0], lines[2], lines[4]])
    # Where a template needs half of all documents, those in a third of them stay.
    rows += [(100 + i, own_text(rng)) for i in range(24)]
    assert texts_of(spark, rows, min_share=0.5) == dict(rows)


def test_an_empty_table(spark):
    assert texts_of(spark, []) == {}

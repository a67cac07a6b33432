"""Document counts and verdicts against the same rules in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

from flightlens.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, common int, n_words string, lines int"


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = defaultdict(list)
    for i in range(len(words) - 2):
        runs[tuple(words[i: i + 3])].append(i)
    repeated = len({i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def distance(p, q):
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(sum(x * math.log2(x / m) for r in (p, q) for x, m in zip(r, mean) if x) / 2)


def histograms(text, common):
    words = WORD.findall(text)
    letters = "".join(words)
    kind = Counter("a" if "a" <= c <= "z" else "A" if "A" <= c <= "Z" else "0" if c in "0123456789" else "é" if c.isalpha() else "." for c in letters)
    seen = Counter(w if w in common else None for w in words)
    return [kind[k] / len(letters) for k in "aA0é."], [seen[w] / len(words) for w in (*common, None)]


def made_up_documents():
    rng = random.Random(12)
    small = {"en": "the of and to in that is".split(), "fr": "le la de et un est que".split()}
    word = lambda: "".join(rng.choice("abcdefghijklmé") for _ in range(rng.randint(2, 9)))
    prose = lambda lang, n: " ".join(rng.choice(small[lang]) if rng.random() < 0.4 else word() for _ in range(n))
    rows = [(prose(lang, rng.randint(10, 300)), lang) for lang in ("en", "fr") for _ in range(60)]
    rows += [(prose("en", 90).upper() + "!!", "en"), (" ".join(w + "###" for w in prose("en", 90).split()), "en"), (" ".join(word() for _ in range(400)), "en"), (prose("fr", 400), "en")]
    rows += [("one two three " * 40, "en"), ("a b\na b\n \n \na b\n\tc" * 20, "fr"), (None, "en"), ("", "en"), (" \n\x0b\t", None), (prose("en", 80), None), (prose("en", 80), "xx"), (prose("en", 30_000), "en")]
    return [(i - 5, t, lang) for i, (t, lang) in enumerate(rows)]


def test_counts_and_verdicts(spark, monkeypatch):
    monkeypatch.setattr(rules, "MIN_DOCUMENTS", 20)
    rows = made_up_documents()
    got = {r.doc_id: r for r in rules.judge(spark.createDataFrame([(*r, 1, "x", 2) for r in rows], DOCS).repartition(3)).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: counts(t) for i, t, _ in rows}
    kept = {}
    for lang in ("en", "fr"):
        own = [(i, t) for i, t, x in rows if x == lang]
        frequent = Counter(w for _, t in own for w in WORD.findall(t or "")).most_common()
        # Which of several equally frequent words count as common is arbitrary, so only the clear ones are compared.
        common = [w for w, n in frequent[: rules.COMMON_WORDS]]
        long = {i: histograms(t, common) for i, t in own if len(WORD.findall(t or "")) >= rules.MIN_WORDS}
        usual = [[sum(h[k][j] for h in long.values()) / len(long) for j in range(n)] for k, n in ((0, 5), (1, len(common) + 1))]
        for i, h in long.items():
            far = [distance(h[k], usual[k]) for k in (0, 1)]
            assert abs(far[0] - got[i].class_distance) < 1e-6 and abs(far[1] - got[i].word_distance) < 0.05
            kept[i] = not got[i].base_failed and got[i].class_distance <= rules.MAX_CLASS_DISTANCE and got[i].word_distance <= rules.MAX_WORD_DISTANCE
    assert {i: r.kept for i, r in got.items()} == {i: kept.get(i, not got[i].base_failed) for i in got}
    shouted, symbols, list_of_words, french = (got[115 + k] for k in range(4))
    assert not (shouted.kept or symbols.kept or list_of_words.kept or french.kept)
    prose = [got[i] for i, t, _ in rows[:120] if not got[i].base_failed]
    assert sum(r.kept for r in prose) > 0.97 * len(prose)


def test_an_empty_table(spark):
    assert rules.judge(spark.createDataFrame([], DOCS)).count() == 0

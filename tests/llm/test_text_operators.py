"""Text operators on small made-up rows against plain versions, exact round trips and held-out labels."""

import datetime as dt
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import (length_buckets, line_templates, nearest_vectors, ngram_join, piece_encoding, repeated_bytes,
                            repeated_windows, toxicity, warc_archive, weighted_fingerprints)
from flightlens.plans import workspace
from tests.llm import plain

# Extra columns with names that the operators use inside.
DOCS = "doc_id long, text string, n int, node string, component string, place int, n_chars int"


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(300).split(" "), text(70)
    rows = [None, "", " \n\t ", "one", "One", "two words", "a b c d e", "a b c d e", "é" * 900, "xy" * 700, text(6000)]
    rows += [" ".join(base)] * 4
    for k in range(12):
        near = list(base)
        for _ in range(k):
            near[rng.randrange(300)] = word()
        rows.append(" ".join(near))
    rows += [f"{text(rng.randint(0, 90))}\n{passage} {text(rng.randint(0, 90))}" for _ in range(8)]
    rows += [text(rng.randint(1, 120)) for _ in range(20)]
    ids = rng.sample(range(-50, 5000), len(rows))
    return list(zip(ids, rows))


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", None, 2, -1) for i, t in ROWS], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_near_duplicates_equal_all_pairs(docs, none):
    assert by_id(ngram_join.near_duplicates(docs)) == plain.near_components(ROWS)
    assert ngram_join.near_duplicates(none).count() == 0


def test_a_large_group_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(8)  # made-up copies of one text with up to six words changed
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), i % 7):
            words[k] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    fresh, paths = workspace.fresh, []
    monkeypatch.setattr(workspace, "fresh", lambda spark, name: paths.append((name, fresh(spark, name))) or paths[-1][1])
    monkeypatch.setattr(ngram_join, "VOICES", 8)
    assert by_id(ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == plain.near_components(rows)
    compared = sum(spark.read.parquet(path).count() for name, path in paths if name == "pairs")
    assert compared < 10_000


def test_prefix_tree_finds_what_set_operations_find():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 10**6, 700)).astype(np.uint64)
    sets = [np.unique(np.concatenate((base[rng.random(len(base)) < keep], rng.integers(0, 10**6, extra).astype(np.uint64)))) for keep in (0.7, 0.85, 0.95, 1) for extra in (1, 40, 120)]
    want = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(s, base)) >= 80 * len(np.union1d(s, base))]
    assert sorted(ngram_join.matches(sets, base)) == want and want


def test_repeated_passages(docs, none):
    assert by_id(repeated_windows.remove_repeated(docs)) == plain.without_earlier_passages(ROWS)
    assert repeated_windows.remove_repeated(none).count() == 0


def test_repeated_bytes(docs, none):
    assert by_id(repeated_bytes.removal_digests(docs)) == plain.without_repeated_bytes(ROWS)
    assert repeated_bytes.removal_digests(none).count() == 0


def test_cut_texts_keep_all_rows_and_columns(docs):
    out = repeated_bytes.remove_repeated(docs)
    assert out.columns == docs.columns
    got, want = {r.doc_id: r.text for r in out.collect()}, plain.without_repeated_bytes(ROWS)
    assert got.keys() == want.keys()
    assert all(got[i] == t for i, t in ROWS if not want[i][1])
    assert all(len((got[i] or "").encode()) <= want[i][0] - want[i][1] for i, _ in ROWS)


def test_encoding_equals_the_library(docs, none):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(piece_encoding.encode_texts(docs, model))
    for i, t in ROWS:
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert got[i] == (ids, library.decode(ids))
    assert piece_encoding.encoding_digests(none, model).count() == 0


def test_heap_agenda_equals_the_library():
    merger = piece_encoding.Merger(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for word in ("internationalisation", "zzzzzzzz", "theatrethere"):
        symbols = [int(merger.of_char[ord(c)]) for c in "▁" + word]
        assert merger.merge_one(symbols) == merger.library.encode(word)


def test_archives_round_trip_and_ignore_quoted_records(spark):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: a payload that quotes a record
    same = "<p>" + "copy " * 400
    html = {1: same, 2: f"a\r\n\r\n{quoted}{quoted}b", 3: None, 4: "", 5: same, 6: "short", 7: "short", 8: same, 9: quoted, 10: "é\r\n" * 600}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://x/{i}", h, 7) for i, h in html.items()], "page_id long, url string, html string, size int")
    folder = workspace.fresh(spark, "archives-test")
    warc_archive.write_archives(pages, folder, records_per_file=4)
    rows = {r.page_id: r for r in warc_archive.read_archives(spark, folder).collect()}
    assert rows.keys() == html.keys()
    for i, h in html.items():
        data = (h or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 8) if i in (1, 5) else ("response", None))
        assert rows[i].payload == (b"" if i in (1, 5) else data)
    files = spark.read.format("binaryFile").load(folder).select("content").collect()
    headers = [fields for f in files for fields, _ in warc_archive.records(bytes(f.content))]
    assert len(headers) == len(html) and all({"warc-type", "warc-record-id", "warc-date", "content-length"} <= h.keys() for h in headers)
    written = [dt.datetime.strptime(h["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc) for h in headers]
    assert all(abs(dt.datetime.now(dt.timezone.utc) - t) < dt.timedelta(minutes=10) for t in written)
    assert all(("warc-profile" in h) == (h["warc-type"] == "revisit") for h in headers)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    v = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    v |= {300 + i: v[7] for i in range(40)}  # ties
    odd = {900: None, 950: [float("nan")] * 8, 951: [None] * 8, 952: [float("inf")] * 8}
    whole = nearest_vectors.whole_vectors(spark.createDataFrame(list((v | odd).items()), "vec_id long, embedding array<double>"))
    got = nearest_vectors.top_k(whole, whole.where("vec_id % 50 = 0"), k=5, pivots=6, block_rows=50).collect()
    m = {i: np.floor(256 * np.array(x)).astype(int) for i, x in v.items()}
    want = [(q, r + 1, i, s) for q in m if q % 50 == 0 for r, (s, i) in enumerate(sorted(((int(m[q] @ m[i]), i) for i in m if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, got)) == sorted(want)
    assert nearest_vectors.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)  # made-up labels: texts with one of two invented slurs are toxic
    text = lambda bad: " ".join(rng.choice(["grundle", "snerkish"]) if bad and k == 3 else rng.choice("the of and is to in that it for as".split()) for k in range(30))
    rows = [(i, text(i % 4 == 0), 1, int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 600] + [(900, None, 1)], "doc_id long, quality int, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(scored) == 802
    assert all((r.p_toxic >= 0.5) == (r.doc_id % 4 == 0) for r in scored if 600 <= r.doc_id < 800)
    assert all(r.p_toxic < 0.5 for r in scored if r.doc_id >= 900)
    with pytest.raises(ValueError):
        toxicity.train(docs, labels.limit(0))


def test_fingerprints_estimate_weighted_similarity(spark, docs):
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:1500])), (3, " ".join(words)), (4, " ".join(words * 2))], "doc_id long, text string")
    f = by_id(weighted_fingerprints.fingerprints(texts, ["doc_id"]))
    near = lambda a, b: sum(f[a][0][k: k + 4] == f[b][0][k: k + 4] for k in range(0, 256, 4)) / 64
    assert f[1] == f[3]
    assert abs(near(1, 2) - 0.75) < 0.2 and abs(near(1, 4) - 0.5) < 0.2
    got, ordered = by_id(weighted_fingerprints.compare_edited(docs)), sorted(ROWS, reverse=True)
    for k, (i, t) in enumerate(ordered):
        t, following = t or "", ordered[(k + 1) % len(ordered)][1] or ""
        third = len(t) // 3
        assert got[i][:2] == (len(t), plain.sha(t[: len(t) - third] + following[:third]))


def test_fingerprints_weigh_repeated_passages(spark):
    rng = random.Random(9)
    own = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    refrain = own(5)
    rows = [(i, " ".join([refrain] * 200 + [own(300)])) for i in range(30)] + [(30, " ".join([refrain] * 50 + [own(300)]))]
    f = by_id(weighted_fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]))
    bags = {i: Counter(zip(*(t.split(" ")[k:] for k in range(5)))) for i, t in rows}
    alike = lambda a, b: sum(f[a][0][k: k + 4] == f[b][0][k: k + 4] for k in range(0, 256, 4)) / 64
    exact = lambda a, b: (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total()
    for pairs in ([(i, i + 1) for i in range(0, 30, 2)], [(i, 30) for i in range(30)]):
        assert abs(np.mean([alike(*p) for p in pairs]) - np.mean([exact(*p) for p in pairs])) < 0.08


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(6)
    line = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.choice('klmnop')}{rng.choice('aeiou')}" for _ in range(9))
    copied = "\n".join(line() for _ in range(4))
    rows = [(i, f"{line()}\nCopyright {2000 + i} by the Example Company, all rights reserved\n{line()}") for i in range(30)]
    rows += [(100 + i, copied) for i in range(40)] + [(200, None), (201, ""), (202, "one")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, template string, n_chars int")
    got = by_id(line_templates.drop_recurring(docs))
    assert got.keys() == dict(rows).keys()
    for i, t in rows:
        want = "\n".join(x for x in t.split("\n") if "Copyright" not in x) if t else t
        assert got[i][0] == want and got[i][2] == (None if t is None else len(want))


def test_lines_recur_by_documents_and_not_by_place(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    line = lambda n=9: " ".join(word() for _ in range(n))
    notice = ["All news of the day", "Please accept our terms of use", "Write to the editors with any question"]
    rows = [(i, notice + [line(), line()]) for i in range(25)]
    rows.append((50, [line()] + [f"Step {k} takes {k + 3} minutes" for k in range(30)] + [line()]))
    base = [line(20) for _ in range(6)]
    for i in range(60):  # copies with one edited word each
        copy = [x.split(" ") for x in base]
        copy[i % 6][rng.randrange(20)] = word()
        rows.append((100 + i, [" ".join(x) for x in copy]))
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in rows], "doc_id long, text string")
    got = by_id(line_templates.drop_recurring(docs))
    for i, x in rows:
        assert got[i][0] == "\n".join(y for y in x if y not in notice)


def test_packing_holds_every_document_within_the_budget(docs, none):
    rows = length_buckets.pack(docs, buckets=4, token_budget=600).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(plain.WORD.findall(t or "")) for i, t in ROWS}
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.bucket_tokens
        batches.setdefault(r.batch_id, []).append(r)
    assert all(len(b) == 1 or len(b) * b[0].bucket_tokens <= 600 for b in batches.values())
    assert all(sorted(r.place for r in b) == list(range(len(b))) for b in batches.values())
    assert length_buckets.pack(none).count() == 0


def test_boundaries_waste_the_least():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])
    padded = lambda bounds: sum(min(b for b in bounds if b >= a) * n for a, n in zip(lengths, counts))
    best = min(padded((*c, 30)) for c in combinations(lengths[:-1], 2))
    assert padded(length_buckets.boundaries(lengths, counts, 3)) == best


def test_boundaries_of_many_lengths():
    rng = random.Random(3)
    for n in (5, 17, 60):
        lengths = sorted(rng.sample(range(1, 500), n))
        counts = [rng.choice((1, 2, 50)) for _ in lengths]
        cost = {0: 0}
        for _ in range(4):  # the least tokens of the first j lengths in so many buckets
            cost = {j: min([cost[i] + lengths[j - 1] * sum(counts[i:j]) for i in range(j) if i in cost] + [cost.get(j, 10**9)]) for j in range(n + 1)} | {0: 0}
        bounds = length_buckets.boundaries(lengths, counts, 4)
        assert len(bounds) <= 4 and sum(min(b for b in bounds if b >= a) * m for a, m in zip(lengths, counts)) == cost[n]


def test_a_long_document_leaves_the_other_buckets_exact(spark):
    sizes = [3, 5, 8, 13, 21] * 4 + [300_000]
    docs = spark.createDataFrame([(i, "a " * n) for i, n in enumerate(sizes)], "doc_id long, text string")
    assert all(r.bucket_tokens == r.n_tokens for r in length_buckets.pack(docs).collect())

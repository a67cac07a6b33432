"""The Merkle manifest against hash trees built level by level in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from flightlens.llm import merkle_manifest
from flightlens.plans import workspace

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree int, place string, block int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over some nodes, and the siblings of each on the way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            if i ^ 1 < len(nodes):
                beside[k].append(nodes[i ^ 1])
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf(r) for r in sorted(r for r in rows if r[2] == lang)]) for lang in langs]
    root, above = climb([t[0] for t in trees])
    out = {}
    for lang, (subroot, beside), up in zip(langs, trees, above):
        for r, own in zip(sorted(r for r in rows if r[2] == lang), beside):
            out[r[0]] = (leaf(r), subroot, root, h(*own, *up))
    return out


def made_up_rows(sizes):
    rng = random.Random(1)
    ids = rng.sample(range(-100, 10_000), sum(sizes.values()))
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [(i, rng.choice([None, "", "src", "é"]), lang, rng.choice([None, 3, -4]), rng.choice([None, "", "word", "é\n" * 5000])) for i, lang in zip(ids, langs)]


@pytest.mark.parametrize("sizes", [{"en": 37, None: 4, "": 1, "é": 9, "fr": 8}, {"en": 1}, {"en": 5}])
def test_paths_lead_to_the_root(spark, sizes):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], COLUMNS).repartition(3)
    # Subtrees of two levels, so that there are several layers of them.
    manifest = merkle_manifest.write_manifest(docs, workspace.fresh(spark, "manifest-test"), levels=2)
    want = expected(rows)
    got = {r.doc_id: r for r in manifest.verify(docs).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    assert all(r.verified and r.folded_root == r.root for r in got.values())

    changed = [(r[0], r[1], r[2], 7, r[4]) if k % 3 == 0 else r for k, r in enumerate(rows)] + [(20_000, None, None, None, "new")]
    for r in manifest.verify(spark.createDataFrame([(*r, 1, "x", 2) for r in changed], COLUMNS)).collect():
        if r.doc_id == 20_000:
            assert tuple(r)[1:] == (None,) * 5 + (False,)
        else:
            same = next(x for x in changed if x[0] == r.doc_id) in rows
            assert r.verified == same and (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]


def test_an_empty_table_has_an_empty_manifest(spark):
    none = spark.createDataFrame([], COLUMNS)
    manifest = merkle_manifest.write_manifest(none, workspace.fresh(spark, "manifest-test"))
    assert manifest.verify(none).count() == 0
    row = manifest.verify(spark.createDataFrame([(1, None, None, None, None, 1, "x", 2)], COLUMNS)).first()
    assert not row.verified and row.root is None


def test_every_node_has_its_own_place_in_the_layout():
    for levels in range(1, 9):
        place = merkle_manifest.layout(levels)
        assert sorted(place) == list(range((1 << levels) - 1)) and place[0] == 0
    # Four levels: the upper two, then four lower trees of two levels, each side by side.
    assert list(merkle_manifest.layout(4)) == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]
    assert np.array_equal(merkle_manifest.layout(2), [0, 1, 2])

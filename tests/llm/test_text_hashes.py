"""Texts that defeat polynomial hashes modulo a power of two, whatever the base."""

import os

import numpy as np

from flightlens.llm import ngram_join, piece_encoding, repeated_windows, texts
from tests.llm import plain

FIRST = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))  # the Thue-Morse sequence
SECOND = FIRST.translate(str.maketrans("ab", "ba"))


def test_spans_of_equal_content_have_equal_hashes():
    rng = np.random.default_rng(8)
    data = rng.integers(0, 3, 3000).astype(np.uint8)
    run = texts.SpanHasher(texts.byte_codes(data))
    for size in (1, 2, 7, 40):
        start = np.arange(len(data) - size + 1)
        hashes = run(start, start + size).tolist()
        content = [data[s: s + size].tobytes() for s in start]
        assert len(set(zip(hashes, content))) == len(set(hashes)) == len(set(content))


def test_operators_tell_the_words_apart(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, FIRST), (2, SECOND), (3, " ".join([*words, FIRST])), (4, " ".join(["x", *words[20:], SECOND])), (5, " ".join(FIRST)), (6, " ".join(SECOND))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    by_id = lambda df: {r[0]: tuple(r[1:]) for r in df.collect()}
    assert by_id(ngram_join.near_duplicates(docs)) == plain.near_components(rows)
    assert by_id(repeated_windows.remove_repeated(docs)) == plain.without_earlier_passages(rows)

    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(piece_encoding.encode_texts(docs, model))
    assert all(got[i][0] == library.encode(t, add_bos=True, add_eos=True) for i, t in rows)

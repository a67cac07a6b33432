"""Memory of the search for repeated strings."""

import tracemalloc

import numpy as np
import pyarrow as pa

from flightlens.llm import repeated_bytes, texts


def test_a_task_hashes_little_text_at_once():
    rng = np.random.default_rng(1)  # made-up texts of random letters
    rows = [rng.integers(97, 123, 2000, dtype=np.uint8).tobytes().decode() for _ in range(3000)]
    texts._powers.clear()
    tracemalloc.start()
    try:
        for piece in texts.pieces([pa.RecordBatch.from_pydict({"text": rows})], limit=repeated_bytes.PIECE_BYTES):
            repeated_bytes.Samples(piece.column("text"), repeated_bytes.LENGTH)
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()

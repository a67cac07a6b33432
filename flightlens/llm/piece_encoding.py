"""Encode text with a merge-type (BPE) SentencePiece vocabulary, and decode it again.

Merging works from an agenda of adjacent symbol pairs ordered by score: the best pair of a word,
leftmost among equals, becomes one symbol and its neighbours enter the agenda. Pieces never
continue across the start of a run of spaces, so each distinct word of a few megabytes of text is
merged once, all words side by side. Every distinct word's ids are checked against the
sentencepiece library; if any differ, the library's own ids are used for that stretch of text.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from flightlens.llm import texts

LONG_WORD = 256
KNOWN_WORDS = 1 << 20  # a worker remembers the ids of so many distinct words
CHECKED_AT_ONCE = 4096
NONE = np.int64(2**31 - 1)
SPACE = "▁"


class Merger:
    """A vocabulary's merges. Symbols are piece ids, or the vocabulary's size plus a code point."""

    def __init__(self, model: str | bytes):
        import sentencepiece

        given = {"model_proto": model} if isinstance(model, bytes) else {"model_file": model}
        self.library = sp = sentencepiece.SentencePieceProcessor(**given)
        self.size = sp.get_piece_size()
        plain = [i for i in range(self.size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        names = {sp.id_to_piece(i): i for i in plain}
        self.of_char = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for name, i in names.items():
            if len(name) == 1:
                self.of_char[ord(name)] = i
        symbol = lambda s: int(self.of_char[ord(s)]) if len(s) == 1 else names.get(s)
        by_score = {i: r for r, i in enumerate(sorted(plain, key=lambda i: -sp.get_score(i)))}
        pairs = {}
        for name, i in names.items():
            for k in range(1, len(name)):
                a, b = symbol(name[:k]), symbol(name[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = (by_score[i], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in self.keys.tolist()], np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], np.int64)
        self.by_rank = np.zeros(self.size, np.int64)
        self.by_rank[self.ranks] = self.merged
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        long = [n for n in names if len(n) > 1]
        self.cut_at_space = not any(SPACE in n.lstrip(SPACE) for n in long)
        inner = set("".join(long))
        self.known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.lone = np.array([b < 128 and b != 0x20 and chr(b) not in inner for b in range(256)])  # bytes that no merge takes in

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair's piece in the order of scores; NONE if there is no such piece."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single word with a heap as its agenda: for words of any length."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        symbols, agenda = list(symbols), []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols) and (found := self.pairs.get(symbols[i] << 32 | symbols[after[i]])):
                heapq.heappush(agenda, (found[0], i, symbols[i], symbols[after[i]], found[1]))

        for i in range(len(symbols)):
            offer(i)
        while agenda:
            _, i, a, b, new = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue  # a part has gone into another piece meanwhile
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def merge_all(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once; each round takes the best entry of every word's agenda."""
        done_at, done = [], []
        word = np.repeat(np.arange(len(lengths)), lengths)
        for w in np.flatnonzero(lengths > LONG_WORD):
            start = int(lengths[:w].sum())
            done.append(np.array(self.merge_one(symbols[start: start + lengths[w]].tolist()), np.int64))
            done_at.append(np.full(len(done[-1]), w))
        keep = lengths[word] <= LONG_WORD
        symbols, word = symbols[keep], word[keep]
        rank = np.full(len(symbols), NONE)
        if len(symbols):
            rank[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), NONE)
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            open_ = best >> 32 != NONE
            still = np.repeat(open_, np.diff(np.append(first, len(word))))
            done.append(symbols[~still])
            done_at.append(word[~still])
            at = best[open_] & 0xFFFFFFFF
            if not len(at):
                break
            symbols[at] = self.by_rank[best[open_] >> 32]
            still[at + 1] = False
            to = np.cumsum(still) - 1
            symbols, word, rank, at = symbols[still], word[still], rank[still], to[at]
            for i in (at[at > 0] - 1, at):
                j = np.minimum(i + 1, len(word) - 1)
                rank[i] = np.where((word[i] == word[j]) & (i != j), self.rank(symbols[i], symbols[j]), NONE)
        at, out = np.concatenate(done_at or [word]), np.concatenate(done or [symbols])
        order = np.argsort(at, kind="stable")
        return out[order], np.bincount(at, minlength=len(lengths))

    def ids(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids; a character without a piece becomes its UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, lengths
        chars, which = np.unique(symbols[odd], return_inverse=True)
        coded = [self.byte_ids[list(chr(c - self.size).encode())] for c in chars.tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[odd] = np.array([len(c) for c in coded])[which]
        out = np.repeat(symbols, sizes)
        starts = np.cumsum(sizes) - sizes
        flat, size = np.concatenate(coded), np.array([len(c) for c in coded])
        out[texts.ragged(starts[odd], sizes[odd])] = flat[texts.ragged((np.cumsum(size) - size)[which], size[which])]
        word = np.repeat(np.arange(len(lengths)), lengths)
        return out, np.bincount(word, weights=sizes, minlength=len(lengths)).astype(np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after the other, and the number of each row's ids."""
        plain = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE, " ")
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        led = pc.if_else(pc.equal(plain, none), none, pc.binary_join_element_wise(space, plain, none))
        data, offsets = texts.bytes_of(led)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(column), np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        if self.cut_at_space:
            space, lone = data == 0x20, self.lone[data]
            begins[:-1] |= lone
            begins[1:-1] |= (space[1:] & ~space[:-1]) | lone[:-1]
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))
        words, first, which = np.unique(texts.SpanHasher(texts.byte_codes(data))(start, end), return_index=True, return_inverse=True)
        hashes, at, count, pool = self.known
        new = np.flatnonzero(~np.isin(words, hashes, assume_unique=True))
        if len(new):
            size = end[first[new]] - start[first[new]]
            own = data[texts.ragged(start[first[new]], size)]
            heads = np.cumsum(size) - size
            chars = np.add.reduceat((own & 0xC0 != 0x80).astype(np.int64), heads)
            points = np.frombuffer(own.tobytes().decode("utf-8").replace(" ", SPACE).encode("utf-32-le"), np.uint32)
            ids, lengths = self.ids(*self.merge_all(self.of_char[points], chars))
            if not self._agrees(own, heads, size, ids, lengths):
                rows = self.library.encode(pc.fill_null(column, "").to_pylist(), num_threads=1)
                return np.array([i for r in rows for i in r], np.int64), np.array([len(r) for r in rows], np.int64)
            hashes = np.concatenate((hashes, words[new]))
            order = np.argsort(hashes)
            at = np.concatenate((at, len(pool) + np.cumsum(lengths) - lengths))[order]
            count, pool, hashes = np.concatenate((count, lengths))[order], np.concatenate((pool, ids.astype(np.int32))), hashes[order]
            if len(hashes) <= KNOWN_WORDS:
                self.known = hashes, at, count, pool
        place = np.searchsorted(hashes, words)[which]
        ends = np.concatenate(([0], np.cumsum(count[place])))
        return pool[texts.ragged(at[place], count[place])], np.diff(ends[np.searchsorted(start, offsets)])

    def _agrees(self, data: np.ndarray, heads: np.ndarray, size: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> bool:
        """Whether the library gives the same ids for all distinct words, laid end to end."""
        led = data[heads] == 0x20
        at = np.cumsum(lengths) - lengths
        if not self.cut_at_space:
            words = [bytes(data[h: h + n]).decode() for h, n in zip(heads, size)]
            return all(self.library.encode(w[1:]) == ids[a: a + n].tolist() for w, a, n in zip(words, at, lengths))
        heads_, size_, at_, lengths_ = heads[led], size[led], at[led], lengths[led]
        for k in range(0, len(heads_), CHECKED_AT_ONCE):
            own = slice(k, k + CHECKED_AT_ONCE)
            laid = data[texts.ragged(heads_[own], size_[own])].tobytes().decode()
            if self.library.encode(laid[1:]) != ids[texts.ragged(at_[own], lengths_[own])].tolist():
                return False
        rest = [bytes(data[h: h + n]).decode() for h, n in zip(heads[~led], size[~led])]
        if not rest:
            return True
        gap = chr(int(np.flatnonzero(self.lone)[0]))
        sep, lead = self.library.encode(gap)[1:], self.library.encode(gap)[:1]
        want = lead + [i for a, n in zip(at[~led], lengths[~led]) for i in (*sep, *ids[a: a + n].tolist())]
        return self.library.encode(gap + gap.join(rest)) == want


@lru_cache(maxsize=2)
def merger(file: str) -> Merger:
    return Merger(SparkFiles.get(file))


def encode_texts(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids (begin and end ids included) and decoded text of every row.

    Returns the id column, ``ids array<int>`` and ``decoded string``. Null counts as empty text,
    which gives just the two framing ids. Repeated rows are encoded each; other columns are ignored.
    The model file is sent to the executors by Spark.
    """
    return _encoded(documents, model_path, id_column, text_column, "ids array<int>, decoded string",
                    lambda ids, decoded: [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())])


def encoding_digests(documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As encode_texts, with the number of ids and SHA-256 digests instead of the ids and the text."""
    return _encoded(documents, model_path, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, decoded: [pa.array([len(i) for i in ids], pa.int64()),
                                          pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                                          pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded])])


def _encoded(documents: DataFrame, model_path: str, id_column: str, text_column: str, columns: str, finish) -> DataFrame:
    documents.sparkSession.sparkContext.addFile(model_path)
    file = os.path.basename(model_path)
    chosen = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = merger(file)
        names = [id_column, *(c.split()[0] for c in columns.split(", "))]
        for piece in texts.pieces(batches):
            ids, counts = m.encode(piece.column("text"))
            ends = np.cumsum(counts)
            framed = [np.concatenate(([m.library.bos_id()], ids[e - n: e], [m.library.eos_id()])) for e, n in zip(ends, counts)]
            decoded = [m.library.decode(i.tolist()) for i in framed]
            yield pa.RecordBatch.from_arrays([piece.column("id"), *finish(framed, decoded)], names=names)

    return chosen.mapInArrow(run, schema)

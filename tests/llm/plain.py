"""The text operators stated row by row in plain Python, for comparison."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(x):
    return hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()


def without_earlier_passages(rows, window=50):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        gone, own = set(), []
        for s in range(len(words) - window + 1):
            run = tuple(words[s: s + window])
            own.append(run)
            if run in seen:
                gone.update(range(s, s + window))
        seen.update(own)
        out[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def without_repeated_bytes(rows, length=400):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(hash(b[s: s + length]) for b in data.values() for s in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        keep = bytearray(b"\1" * len(b))
        for s in range(len(b) - length + 1):
            if count[hash(b[s: s + length])] > 1:
                keep[s: s + length] = bytes(length)
        out[i] = (len(b), keep.count(0), len(re.findall(b"\0+", bytes(keep))), sha(bytes(x for x, k in zip(b, keep) if k)))
    return out


def shingle_set(text, n=5):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k: k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def near_components(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        shared = Counter(j for x in s for j in holders[x] if j < i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}

"""Plain single-machine versions of corpus operators, to compare with."""

import hashlib
import re


def earlier_windows(docs, size):
    """Flags for each item of each document: covered by a window that also
    starts earlier.  ``docs`` has (id, list or bytes), sorted by id."""
    seen, out = set(), {}
    for key, items in docs:
        flags = [False] * len(items)
        for i in range(len(items) - size + 1):
            window = bytes(items[i:i + size]) if isinstance(items, bytes) else tuple(items[i:i + size])
            if window in seen:
                flags[i:i + size] = [True] * size
            seen.add(window)
        out[key] = flags
    return out


def passage_digests(rows, size=20):
    docs = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in sorted(rows)]
    flags = earlier_windows(docs, size)
    return {
        i: (len(w), sum(flags[i]), hashlib.sha256(" ".join(x for x, f in zip(w, flags[i]) if not f).encode()).hexdigest())
        for i, w in docs
    }


def string_digests(rows, size=100):
    docs = [(i, (t or "").encode()) for i, t in sorted(rows)]
    flags = earlier_windows(docs, size)
    return {
        i: (len(b), sum(flags[i]), sum(f and not (k and flags[i][k - 1]) for k, f in enumerate(flags[i])),
            hashlib.sha256(bytes(x for x, f in zip(b, flags[i]) if not f)).hexdigest())
        for i, b in docs
    }


def one_edit(a, b):
    """Whether the texts are equal or one added, deleted or replaced character apart."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or a[same:] == b[same + 1:] or (len(a) == len(b) and a[same + 1:] == b[same + 1:])

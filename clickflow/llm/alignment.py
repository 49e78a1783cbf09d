"""Edit distance of two word sequences by banded alignment."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

#: Words of the spans that anchor an alignment.
ANCHOR = 5


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Insertions, deletions and replacements that turn a into b; most + 1 if there are more.

    Only cells within `most` of the diagonal are looked at. A column of the band is
    held in the bits of two integers, which say where the distance rises and
    falls from one row to the next, so a column takes a dozen operations.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    for _ in range(2):  # what both begin with, then what both end with, costs nothing
        n = min(len(a), len(b))
        unlike = np.flatnonzero(a[:n] != b[:n])
        n = int(unlike[0]) if len(unlike) else n
        a, b = a[n:][::-1], b[n:][::-1]
    if not most:
        return int(not np.array_equal(a, b))
    if min(len(a), len(b)) <= most:
        return min(_plain_distance(a.tolist(), b.tolist()), most + 1)
    rows = a.tolist()
    places: dict[int, int] = {}
    for i, word in enumerate(rows):
        places[word] = places.get(word, 0) | 1 << i
    last, band = 1 << 2 * most, (1 << 2 * most + 1) - 1
    rises, falls, distance = band ^ ((1 << most) - 1), 0, most
    end = last >> 1
    for column, word in enumerate(b.tolist()):
        equal = places.get(word, 0)
        shift = column - most
        equal = (equal >> shift if shift >= 0 else equal << -shift) & band
        level = (((equal & rises) + rises) ^ rises | equal | falls) & band  # as far as the cell before on the diagonal
        up, down = (falls | ~(level | rises)) & band, level & rises
        if column < len(rows) - most:  # the band's lowest cell
            distance += not level & last
        else:  # the last row, which rises within the band
            distance += bool(up & end) - bool(down & end)
            end >>= 1
        if distance > 2 * most + len(b) - len(rows):
            return most + 1
        level >>= 1
        rises, falls = (down | ~(level | up)) & band, level & up
    return min(distance, most + 1)


def _plain_distance(a: list[int], b: list[int]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _longest_rising(values: np.ndarray) -> np.ndarray:
    """Indexes of a longest strictly rising subsequence."""
    if len(values) < 2 or (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails, ends, before = [], [], []
    for i, value in enumerate(values.tolist()):
        at = bisect_left(tails, value)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [value], [i]
    chain, i = [], ends[-1]
    while i >= 0:
        chain.append(i)
        i = before[i]
    return np.array(chain[::-1])


def _anchors(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of spans that both hold exactly once, within the band and in the same order."""
    def once(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = np.zeros(len(words) - ANCHOR + 1, np.uint64)
        for i in range(ANCHOR):
            spans = spans * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(spans)]
        values, first, counts = np.unique(spans, return_index=True, return_counts=True)
        return values[counts == 1], first[counts == 1]

    (in_a, at_a), (in_b, at_b) = once(a), once(b)
    _, i, j = np.intersect1d(in_a, in_b, assume_unique=True, return_indices=True)
    at_a, at_b = at_a[i], at_b[j]
    near = np.abs(at_a - at_b) <= most
    at_a, at_b = at_a[near], at_b[near]
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    chain = _longest_rising(at_b)
    return at_a[chain], at_b[chain]


def anchored_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Length of an alignment through common spans; most + 1 if it is longer.

    Spans of five words that both texts hold once fix the alignment, and the gaps
    between them are aligned in a band. The result is never below the edit distance.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    if min(len(a), len(b)) < ANCHOR:
        return most + 1
    at_a, at_b = _anchors(a, b, most)
    total, end_a, end_b = 0, 0, 0
    # Anchors on the diagonal of the one before continue it; only the others leave gaps.
    new = np.ones(len(at_a), bool)
    new[1:] = (np.diff(at_a) != np.diff(at_b)) | (np.diff(at_a) > ANCHOR)
    starts = np.flatnonzero(new)
    for start, end in zip(starts, [*starts[1:], len(at_a)]):
        skip = max(end_a - at_a[start], end_b - at_b[start], 0)  # overlaps the span before
        if at_a[start] + skip >= at_a[end - 1] + ANCHOR:
            continue
        total += edit_distance(a[end_a : at_a[start] + skip], b[end_b : at_b[start] + skip], most - total)
        if total > most:
            return most + 1
        end_a, end_b = at_a[end - 1] + ANCHOR, at_b[end - 1] + ANCHOR
    return min(total + edit_distance(a[end_a:], b[end_b:], most - total), most + 1)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sequences have in common, repeats counted."""
    both = np.sort(np.concatenate([np.unique(a), np.unique(b)]))
    repeats = len(a) + len(b) - len(both)  # at most so many more
    return int((both[1:] == both[:-1]).sum()) + repeats


def within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most `most` edits turn a into b.

    An edit changes three spans of three words at most, which tells most unlike texts
    apart; an alignment through common spans finds most that are alike. Only the
    others need the whole band.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if min(len(a), len(b)) > 3:
        spans = [x[:-2].astype(np.uint64) << np.uint64(32) | x[1:-1].astype(np.uint64) << np.uint64(16) | x[2:] for x in (a, b)]
        if max(map(len, spans)) - _shared(*spans) > 3 * most:
            return False
        if anchored_distance(a, b, most) <= most:
            return True
    return edit_distance(a, b, most) <= most


def distances(a: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The edit distance of one text to each of many.

    All alignments go on together: each has a lane of two large integers, whose bits
    say where its column rises and falls, and one operation serves all lanes.
    """
    n = len(a)
    found = np.array([max(n, len(b)) if not n or not len(b) else -1 for b in others], np.int64)
    open_ = sorted((i for i in range(len(others)) if found[i] < 0), key=lambda i: len(others[i]))
    if not open_:
        return found
    size = n // 8 + 1  # bytes of a lane; at least one bit takes up a carry
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    masks, none = {word: bits.to_bytes(size, "little") for word, bits in places.items()}, bytes(size)
    lanes = lambda bits: int.from_bytes(bits.to_bytes(size, "little") * len(open_), "little")
    whole, lowest = lanes((1 << n) - 1), lanes(1)
    rises, falls, done = whole, 0, 0
    texts = [others[i].tolist() for i in open_]
    for column in range(len(texts[-1])):
        # Lanes of texts that have ended run on unread.
        equal = int.from_bytes(none * done + b"".join([masks.get(text[column], none) for text in texts[done:]]), "little")
        level = (((equal & rises) + rises) ^ rises | equal | falls) & whole
        up, down = (falls | whole ^ (level | rises)) << 1 & whole | lowest, (level & rises) << 1 & whole
        rises, falls = down | whole ^ (level | up), level & up
        if len(texts[done]) == column + 1:
            high, low = (x.to_bytes(size * len(open_), "little") for x in (rises, falls))
            while done < len(texts) and len(texts[done]) == column + 1:
                lane = slice(done * size, (done + 1) * size)
                found[open_[done]] = column + 1 + int.from_bytes(high[lane], "little").bit_count() - int.from_bytes(low[lane], "little").bit_count()
                done += 1
    return found

"""Plain Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

SPACE = "[\x20\x09-\x0d]"


def statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def exact_groups(rows):
    """doc_id -> (keep_id, group size, digest) for rows with distinct ids."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(SPACE, "", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}


def without_shared_lines(rows, least=10):
    """(doc_id, lines, dropped, text) for each row."""
    key = lambda line: re.sub(f"^{SPACE}+|{SPACE}+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    lines = [(d, (t or "").split("\n")) for d, t in rows]
    found = Counter(k for _, own in lines for k in {key(x) for x in own} if k)
    out = []
    for d, own in lines:
        kept = [x for x in own if found[key(x)] < least]
        out.append((d, len(own), len(own) - len(kept), "\n".join(kept)))
    return out


def without_passages(rows, length):
    """(doc_id, bytes, removed, runs, remaining bytes) for each row."""
    texts = [(d, (t or "").encode()) for d, t in rows]
    found = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if found[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((d, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def shingles(text):
    words = re.findall(b"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def near_components(rows, percent):
    """doc_id -> (set size, smallest id reachable), comparing documents that share a shingle."""
    sets = {d: shingles(t) for d, t in rows}
    having = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            having[x].append(d)
    up = {d: d for d in sets}

    def top(d):
        while up[d] != d:
            up[d] = up[up[d]]
            d = up[d]
        return d

    for a, b in {(a, b) for ds in having.values() for a in ds for b in ds if a < b}:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    return {d: (len(sets[d]), top(d)) for d in sets}

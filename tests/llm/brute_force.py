"""Plain Python versions of the corpus jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shared_lines(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (lines, dropped lines, digest of the rest)."""
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(LOWER)].add(doc)
    result = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key := line.strip(SPACE).translate(LOWER)) < 10
                or len(holders[key]) < 2 or min(holders[key]) == doc]
        result[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return result


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (fingerprint, smallest linked doc_id), comparing all pairs of fingerprints."""
    prints = {doc: fingerprint(text) for doc, text in docs}
    firsts = {}
    for doc, value in sorted(prints.items()):
        firsts.setdefault(value, doc)
    label = dict(firsts)
    links = [(a, b) for a in firsts for b in firsts if a < b and (a ^ b).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {doc: (f"{value:016x}", label[value]) for doc, value in prints.items()}


def benchmark_hits(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """doc_id -> (words, hit words, items found, their digest, contaminated)."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    result = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (window := tuple(w[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[window]
        result[doc] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return result


def check_packing(pieces: list, docs: list[tuple[int, str | None]], encode, length: int) -> None:
    """Every id lies in one piece, sequences are gapless and all but the last are full."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {doc for doc, _ in docs}
    for doc, text in docs:
        ids, at = encode(text or "") + [1], 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            own = b"".join(i.to_bytes(4, "little") for i in ids[at:at + p.length])
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(own), len(ids))
            at += p.length
        assert at == len(ids)
    for sequence, parts in by_sequence.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == length or sequence == max(by_sequence) and at < length


def archived(pages: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """page_id -> (payload bytes, SHA-1, record type, page it refers to)."""
    last = {}
    for page, html in pages:
        last[html or ""] = max(page, last.get(html or "", page))
    result = {}
    for page, html in pages:
        payload = (html or "").encode()
        keeper = last[html or ""] if len(payload) >= 1000 else page
        result[page] = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if keeper == page else "revisit",
                        None if keeper == page else keeper)
    return result


def conversation_digests(turns: list[tuple]) -> dict:
    """conv_id -> (turns, digest of roles and texts, learned characters, their digest)."""
    by_conversation = defaultdict(list)
    for conversation, turn, role, text in turns:
        by_conversation[conversation].append((turn, role or "", text or ""))
    result = {}
    for conversation, own in by_conversation.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        learned = "".join(text for _, role, text in own if role == "assistant")
        result[conversation] = (len(own), sha("".join(f"{r}\n{t}\n" for _, r, t in own)), len(learned), sha(learned))
    return result


def nearest(vectors: list[tuple], queries: list[int], k: int) -> dict:
    """query id -> [(id, cosine), ...], nearest first, ties to the smaller id."""
    def usable(v):
        return v is not None and None not in v and all(math.isfinite(x) for x in v) and any(v)

    held = {i: v for i, v in vectors if usable(v)}
    norms = {i: math.sqrt(math.fsum(x * x for x in v)) for i, v in held.items()}
    result = {}
    for q in queries:
        if q in held:
            scores = [(-round(math.fsum(a * b for a, b in zip(held[q], v)) / norms[q] / norms[i], 12), i)
                      for i, v in held.items() if i != q]
            result[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return result


def unigram_scores(docs: list[tuple[int, str | None]], trained) -> dict[int, tuple]:
    """doc_id -> (tokens, known tokens, training tokens, log10 probability with one added to each count)."""
    tokens = {doc: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None] for doc, text in docs}
    counts = Counter(t for doc, own in tokens.items() if trained(doc) for t in own)
    n, v = sum(counts.values()), len(counts)
    return {doc: (len(own), sum(counts[t] > 0 for t in own), n,
                  math.fsum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)) for doc, own in tokens.items()}

"""Plain Python statements of what the corpus operators return, for small inputs."""

import hashlib
import re
import unicodedata
from collections import defaultdict

import xxhash

SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def a_to_z_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def exact_groups(rows):
    """doc_id -> (keep_id, group_size, kept, sha256)"""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text or ""].append(doc)
    return {
        doc: (max(groups[text or ""]), len(groups[text or ""]), doc == max(groups[text or ""]), sha256(text or ""))
        for doc, text in rows
    }


def without_shared_lines(rows, min_chars=10):
    """doc_id -> (n_lines, n_dropped, kept text)"""
    key = lambda line: a_to_z_lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < 2 or doc == min(holders[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def simhash(text, shingle=3):
    found = words(a_to_z_lower(text or ""))
    if not found:
        return 0
    parts = [" ".join(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def near_groups(rows, max_bits=3):
    """doc_id -> (fingerprint, smallest doc_id reachable)"""
    prints = {doc: simhash(text) for doc, text in rows}
    distinct = sorted(set(prints.values()))
    root = {f: f for f in distinct}

    def find(f):
        while root[f] != f:
            f = root[f]
        return f

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    smallest = {}
    for doc, f in prints.items():
        smallest[find(f)] = min(doc, smallest.get(find(f), doc))
    return {doc: (f"{f:016x}", smallest[find(f)]) for doc, f in prints.items()}


def without_repeated_passages(rows, window=35):
    """doc_id -> (n_words, n_removed, kept words joined by a space)"""
    starts = defaultdict(int)
    for _, text in rows:
        found = words(text)
        for i in range(len(found) - window + 1):
            starts[tuple(found[i : i + window])] += 1
    out = {}
    for doc, text in rows:
        found = words(text)
        gone = set()
        for i in range(len(found) - window + 1):
            if starts[tuple(found[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def text_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)"""
    text = text or ""
    found = words(text)
    lines = [x for x in text.split("\n") if words(x)]
    runs = defaultdict(list)
    for i in range(len(found) - 4):
        runs[tuple(found[i : i + 5])].append(i)
    repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    return (
        len(found),
        sum(map(len, found)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(found) < 10 or 100 * len(repeated) > 20 * len(found),
    )


def passes_quality(text):
    """Whether a text passes the base rules and each of the others."""
    n, chars, n_symbols, n_dup_lines, _, failed = text_counts(text)
    text = text or ""
    n_lines = sum(bool(words(x)) for x in text.split("\n"))
    return not (
        failed
        or 10 * n_symbols > n
        or (n_dup_lines > 2 and 3 * n_dup_lines > n_lines)
        or not 2 * n <= chars <= 15 * n
        or 2 * sum(any(c.isalpha() for c in w) for w in words(text)) < n
        or 2 * sum(unicodedata.category(c) == "Lu" for c in text) > chars
        or 5 * text.count("!") > n
    )


def archive_records(rows, min_bytes=1000):
    """page_id -> (payload_bytes, SHA-1, record type, page that it refers to)"""
    latest = {}
    for page, html in rows:
        latest[html or ""] = max(page, latest.get(html or "", page))
    out = {}
    for page, html in rows:
        payload = (html or "").encode()
        first = latest[html or ""]
        revisit = len(payload) >= min_bytes and page != first
        digest = hashlib.sha1(payload).hexdigest()
        out[page] = (len(payload), digest, "revisit" if revisit else "response", first if revisit else None)
    return out


def personal_data(text):
    """kind, start and end of each strict match, straight from the written patterns."""
    text = text or ""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    order = ["email", "ip", "card", "phone"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))

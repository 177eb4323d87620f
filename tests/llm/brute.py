"""Plain statements of what the document operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter


def spaced_words(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, length: int = 5) -> set[tuple[bytes, ...]]:
    found = spaced_words(text)
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def smallest_reachable(sets: dict[int, set], similar) -> dict[int, int]:
    """Component of every id, comparing all pairs."""
    component = {i: i for i in sets}
    ids = sorted(sets)
    for place, one in enumerate(ids):
        for other in ids[:place]:
            if component[one] != component[other] and similar(sets[one], sets[other]):
                low, high = sorted((component[one], component[other]))
                component = {i: low if c == high else c for i, c in component.items()}
    return component


def valid_card(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (2 * d > 9) for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    """Spans of all patterns whose match passes the pattern's test, kind by kind."""
    return [(kind, *m.span()) for kind, (pattern, test) in patterns.items() for m in re.finditer(pattern, text or "") if test(m)]


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: valid_card(m[0])),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m[0]) <= 15),
}
SECRET = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[1]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def benchmark_hits(text: str | None, items: dict[str, str | None], length: int = 10) -> tuple[int, list[str]]:
    """Words of a text inside any benchmark window, and the items these are from."""
    found, hit, seen = plain_words(text), set(), set()
    for item, item_text in items.items():
        known = plain_words(item_text)
        size = min(length, len(known))
        known_windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if known else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in known_windows:
                hit |= set(range(i, i + size))
                seen.add(item)
    return len(hit), sorted(seen)


def text_counts(text: str | None) -> dict[str, int]:
    """The counts behind the quality rules."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    found = [w.decode() for w in plain_words(text)]
    return sorted((i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split())


def periodic_stretches(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of all stretches with four copies or more of their shortest part."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(6, 4 * period) and not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collocations(documents: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """The best phrases per language, from counts of all phrases of up to five words."""
    counts, sizes = {}, Counter()
    for lang, text in documents:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        best = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in covered)[:top]
        rows += [(lang, rank, name.decode(), -a, left, right, sizes[lang], -score) for rank, (score, a, name, left, right) in enumerate(best, 1)]
    return sorted(rows)

"""Brute-force Python reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def exact_duplicate_groups(docs: Sequence[tuple[int, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    return [
        (id_, max(ids), len(ids), id_ == max(ids), sha256(text))
        for text, ids in groups.items()
        for id_ in ids
    ]


def shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def near_duplicate_groups(
    docs: Sequence[tuple[int, str | None]], shingle_size: int
) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (id_a, small), (id_b, large) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if small and 5 * len(small) >= 4 * len(large):
            overlap = len(small & large)
            if 5 * overlap >= 4 * (len(small) + len(large) - overlap):
                min_root, max_root = sorted((find_root(id_a), find_root(id_b)))
                parent[max_root] = min_root
    return [
        (id_, len(shingle_set), find_root(id_), find_root(id_) == id_)
        for id_, shingle_set in shingle_sets.items()
    ]


def remove_repeated_spans(
    docs: Sequence[tuple[int, str | None]], window_size: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            ngram = " ".join(tokens[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        rows.append((doc_id, len(tokens), len(removed), deduplicated_text))
    return rows


def entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(entity_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if entity_type == "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if entity_type == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return entity_type == "email" or 10 <= len(digits) <= 15

    spans = [
        (entity_type, *match.span())
        for entity_type, pattern in ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(entity_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate 1.5x the total size across sources, cycling through weights 5, 2, 1 and capping each at 2x its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def sainte_lague(votes: Mapping[str, float], nb_seats: int) -> list[str]:
    """Return the winner of each seat in Sainte-Lague allocation order, breaking ties by ascending name."""
    seat_counts, winners = Counter(), []
    for _ in range(nb_seats):
        winners.append(
            max(
                sorted(votes),
                key=lambda name: votes[name] / (2 * seat_counts[name] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners


def archive_index(pages: Sequence[tuple[int, str | None]]) -> list[tuple]:
    first_id_by_html, rows = {}, []
    for page_id, html in sorted(pages):
        size = len((html or "").encode())
        ref_id = first_id_by_html.setdefault(html, page_id) if size >= 100 else page_id
        rows.append(
            (
                page_id,
                size,
                sha256(html),
                *(("response", None) if ref_id == page_id else ("revisit", ref_id)),
            )
        )
    return rows


def area_under_curve(positives: Sequence[float], negatives: Sequence[float]) -> float:
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))

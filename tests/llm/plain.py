"""Naive reference implementations of the operators, for small inputs."""

import re
from collections import Counter
from functools import cache

import numpy as np

WHITESPACE = " \t\n\x0b\x0c\r"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_violations(messages: list[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in messages:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.strip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_min_cost_repair(messages: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return (cost, edit script, repaired messages), memoizing on position and previous role."""
    violations = find_violations(messages)
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def repair_suffix(i: int, prev_role: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())] if i == len(messages) and prev_role in ("", "a") else []
        )

        def add_candidate(cost, action, emitted, suffix):
            candidates.append(
                (cost + suffix[0], action + suffix[1], emitted + suffix[2])
            )

        expected = transitions[prev_role][-1]
        if n_inserted < 2:
            add_candidate(
                3,
                "I",
                ((ROLE_NAMES[expected], ""),),
                repair_suffix(i, expected, n_inserted + 1),
            )
        if i < len(messages):
            (role, text), penalty = messages[i], 3 * (violations[i] == "truncated")
            add_candidate(4, "D", (), repair_suffix(i + 1, prev_role, 0))
            if violations[i] in (None, "truncated"):
                add_candidate(
                    3 + penalty,
                    "R",
                    ((ROLE_NAMES[expected], text),),
                    repair_suffix(i + 1, expected, 0),
                )
                if role and role[0] in transitions[prev_role]:
                    add_candidate(
                        penalty, "K", ((role, text),), repair_suffix(i + 1, role[0], 0)
                    )
        return min(candidates, default=(10**9, "", ()))

    for i in reversed(range(len(messages))):
        repair_suffix(i, "", 0)
    return repair_suffix(0, "", 0)


def diagnose_conversation(rows: list[tuple]) -> tuple:
    """Return the six metrics, edit script and repaired messages for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    messages = [row[1:] for row in rows]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    violations = Counter(find_violations(messages))
    initials = [role[:1] for role, _ in messages]
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])
    )
    counts = (violations[kind] for kind in ("blank", "duplicate", "truncated"))
    return gaps, *counts, invalid_transitions, *find_min_cost_repair(messages)


def tokenize_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def find_spelling_variants(
    occurrences, min_letters: int = 5, min_occurrences: int = 3
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, form count) by brute force."""
    counts = Counter(word for word in occurrences if len(word) >= min_letters)
    freq = {word: count for word, count in counts.items() if count >= min_occurrences}
    alphabet = {"", *"".join(freq)}
    preferred = {}
    n_neighbours = {}
    for word in freq:
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        candidates = (
            head + letter + tail for head, tail in splits for letter in alphabet
        )
        neighbours = {other for other in candidates if other in freq} - {word}
        best = min(neighbours, key=lambda other: (-freq[other], other), default=None)
        preferred[word], n_neighbours[word] = (
            best if neighbours and freq[best] >= 2 * freq[word] else None
        ), len(neighbours)

    def find_root(word):
        return word if preferred[word] is None else find_root(preferred[word])

    return [
        (
            word,
            preferred[word],
            find_root(word),
            freq[word],
            n_neighbours[word],
            freq.get(preferred[word]),
        )
        for word in freq
    ]


def cluster_vectors(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    """Cluster (id, vector, label) rows by pairwise cosine; return (id, degree, component, kept)."""
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 2))
    vectors = np.array([row[1] for row in rows], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    component = ids
    while (
        (min_ids := np.where(adjacency, component, ids.max()).min(axis=1)) != component
    ).any():
        component = min_ids
    columns = ids, adjacency.sum(axis=1) - 1, component, ids == component
    return list(zip(*(column.tolist() for column in columns)))

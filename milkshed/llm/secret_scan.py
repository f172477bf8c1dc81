"""Find credentials in texts, including inside nested URL, Unicode, base64 and compressed layers.

A worklist starts with the original text. Each layer is scanned and then decoded into further
layers, until decoding yields nothing new. Findings are mapped back to offsets in the original text.
The traversal is depth-first, so only one layer per depth is held in memory at a time.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milkshed.llm.layers import (
    BASE64_START,
    PERCENT_ESCAPE,
    UNICODE_ESCAPE,
    Layer,
    unwrap,
)
from milkshed.llm.tasks import map_texts

SECRET = "struct<kind: string, start: bigint, end: bigint, encodings: array<string>>"


@dataclass(frozen=True)
class SecretRule:
    """Selects leftmost non-overlapping ``pattern`` matches whose ``group`` reaches ``min_length``.

    Patterns must be valid in both Python and RE2. Case folding applies only to ASCII letters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


# Credential assignments, cloud access key ids, and long hexadecimal tokens.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)


class _DecodeBudgetExceeded(Exception):
    """Raised when decoding an encoded span exceeds its byte budget."""


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    max_decoded_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``secrets`` sorted by start and rule, and ``is_complete``.

    Spans are end-exclusive code point offsets into the original text. A secret's ``encodings`` are
    listed outermost first, and are empty for plaintext matches. A secret inside base64 is reported
    with the offsets of the whole encoded span.

    Layers of any size are scanned in bounded memory. To also limit the time spent on decompression
    bombs, set ``max_decoded_bytes``: decoding of a span stops once it exceeds the budget, other
    spans keep their own budgets, and ``is_complete`` is false for that text.

    Null and empty texts have no secrets. Each input row produces one output row regardless of its
    id, without a shuffle. Extra columns of any name are ignored, and empty input gives empty output.
    """
    prefilters = [
        *(rule.pattern for rule in rules),
        PERCENT_ESCAPE,
        UNICODE_ESCAPE,
        BASE64_START,
    ]

    def scan_batch(texts: pa.Array):
        candidate_mask = pc.match_substring_regex(
            texts, "|".join(f"(?:{pattern})" for pattern in prefilters)
        )
        results = [
            (
                scan_text(text.as_py(), rules, max_decoded_bytes)
                if is_candidate
                else ([], True)
            )
            for text, is_candidate in zip(texts, candidate_mask.to_pylist())
        ]
        return map(list, zip(*results))

    result_schema = f"secrets array<{SECRET}>, is_complete boolean"
    return map_texts(docs.select("doc_id", "text"), scan_batch, result_schema)


def scan_text(
    text: str, rules: Sequence[SecretRule] = RULES, max_decoded_bytes: int | None = None
) -> tuple[list[tuple], bool]:
    """Return the secrets in one text, and whether all of its layers were scanned."""
    worklist = [iter([Layer(text)])]
    visited_depths = {}
    findings = {}
    decoded_bytes = Counter()
    is_complete = True

    def consume_budget(source_span: tuple[int, int] | None, num_bytes: int) -> None:
        decoded_bytes[source_span] += num_bytes
        if (
            source_span
            and max_decoded_bytes is not None
            and decoded_bytes[source_span] > max_decoded_bytes
        ):
            raise _DecodeBudgetExceeded

    while worklist:
        try:
            layer = next(worklist[-1])
        except (StopIteration, _DecodeBudgetExceeded) as exc:
            is_complete &= isinstance(exc, StopIteration)
            worklist.pop()
            continue
        source_span = layer.trace(0, len(layer.text))[0] if layer.parent else None
        # Identical content from the same source span duplicates another decoding path, unless more
        # data follows it.
        visit_key = (
            hashlib.sha256(layer.text.encode(errors="surrogateescape")).digest(),
            source_span,
        )
        if (
            not layer.text
            or layer.closes_cycle()
            or visited_depths.get(visit_key, math.inf) <= len(worklist)
        ):
            continue
        if not layer.rest and not layer.own.start:
            visited_depths[visit_key] = len(worklist)
        for rule_idx, rule in enumerate(rules):
            for span in rule.spans(layer.text):
                (start, end), encodings = layer.trace(*span)
                existing = findings.get((start, rule_idx, end))
                if not existing or len(encodings) < len(existing[3]):
                    findings[start, rule_idx, end] = rule.kind, start, end, encodings
        worklist.append(unwrap(layer, partial(consume_budget, source_span)))
    return [findings[key] for key in sorted(findings)], is_complete

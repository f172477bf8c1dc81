"""Find the documents that contain a benchmark item, verbatim or with a few edits.

Item-sized windows of every text are embedded by random walks, which map edit distance to Hamming
distance. Bit-sampling LSH generates candidate pairs of windows and items, and each pair is then
verified by its exact edit distance. The corpus only needs to be scanned: the items are broadcast,
and each worker indexes them once.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from milkshed.llm.cgk import find_closest_substring, edit_distance
from milkshed.llm.leak_index import (
    MIN_PASSAGE_LENGTH,
    STRIDE,
    LeakIndex,
    allowed_edits,
    fold_to_symbols,
)
from milkshed.llm.tasks import sizes_to_offsets, share, make_text_udf
from milkshed.llm.words import to_python_strings
from milkshed.sources.scratch import materialize

LEAK_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "line_no", "edits", "start", "end")]
)
LEAKS_SQL_TYPE = (
    f"array<struct<{', '.join(f'{field.name}: bigint' for field in LEAK_ARROW_TYPE)}>>"
)
MAX_INDEXED_CHARS = 1_000_000
MID_WORD_PATTERN = re.compile(r"(?<=\w)\w")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that define a leak of a benchmark item.

    A passage is a leak if its edit distance to an item is at most ``edit_share`` of the item's
    length. Matching is case-insensitive and collapses whitespace. A line with at least
    ``min_line_chars`` characters, such as a question without its answer, is also matched on its
    own. Exact copies are always found. Copies with the maximum allowed edits, whether scattered or
    contiguous, are found with probability at least ``recall``. An item under 24 characters with
    fewer than ``min_words`` words is too short to indicate a leak, so it is logged and skipped.
    """

    edit_share: float = 0.1
    recall: float = 0.9
    min_line_chars: int = 40
    min_words: int = 1

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.1 and 0 < self.recall < 1):
            raise ValueError("edit_share must lie in [0, 0.1] and recall in (0, 1)")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    indexed_characters: int = MAX_INDEXED_CHARS,
) -> DataFrame:
    """Return every row as a ``document`` struct, with its ``leaks`` of ``benchmark`` items.

    A leak has the ``item_id``, the 1-based ``line_no`` if only that line leaked, the number of
    ``edits``, and its span in code points. Null and empty texts have no leaks, and duplicate rows
    are preserved. Items under 24 characters are too short for a window, so they are matched
    exhaustively on word boundaries, with edits still allowed. Null and blank items never match.
    Texts may have any length, extra columns of any name are preserved inside ``document``, and
    empty input yields an empty result.

    Each index holds about ``indexed_characters`` of item text, which bounds the broadcast size. A
    larger benchmark is sharded, and takes one corpus scan per shard plus a join to merge the leaks.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").distinct()
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_chars / indexed_characters), 1)

    def build_leaks_column(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        passages = list(
            _passages(shard_items.filter("text IS NOT NULL").collect(), rule)
        )
        if not passages:
            return array().cast(LEAKS_SQL_TYPE)
        matcher = share(spark, LeakMatcher(passages, rule))
        return make_text_udf(lambda texts: matcher.value.leaks(texts), LEAKS_SQL_TYPE)(
            "document.text"
        )

    def find_shard_leaks(shard: int) -> DataFrame:
        return materialize(
            keyed.select("key", explode(build_leaks_column(shard)).alias("leak"))
        )

    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    keyed = docs.select(join_key, struct("*").alias("document"))
    with_leaks = keyed.withColumn("leaks", build_leaks_column(0))
    if shard_leaks := [find_shard_leaks(shard) for shard in range(1, num_shards)]:
        by_key = reduce(DataFrame.union, shard_leaks).groupBy("key")
        extra_leaks = by_key.agg(collect_set("leak").alias("more"))
        with_leaks = with_leaks.join(extra_leaks.hint("shuffle_hash"), "key", "left")
        with_leaks = with_leaks.withColumn(
            "leaks", coalesce(concat("leaks", "more"), "leaks")
        )
    return with_leaks.select("document", "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule(min_words=3)
) -> DataFrame:
    """Drop the rows that leak a benchmark item, preserving all columns.

    The default rule ignores items such as "the" or "of course", which would empty the corpus.
    """
    return (
        find_leaks(docs, benchmark, rule).filter("size(leaks) = 0").select("document.*")
    )


@dataclass(frozen=True)
class Passage:
    item_id: int | None
    line_no: int | None
    text: str


class LeakMatcher:
    """Finds candidates in the index and keeps those that are within the allowed edit distance."""

    def __init__(self, passages: Sequence[Passage], rule: LeakRule):
        long_passages = (
            passage for passage in passages if len(passage.text) >= MIN_PASSAGE_LENGTH
        )
        self._given, self._rule = passages, rule
        self._passages = sorted(long_passages, key=lambda passage: passage.text)

    @cached_property
    def _short(self) -> "_ShortPassages":
        short_passages = [
            passage for passage in self._given if len(passage.text) < MIN_PASSAGE_LENGTH
        ]
        return _ShortPassages(short_passages, self._rule.edit_share)

    @cached_property
    def _index(self) -> LeakIndex | None:
        symbols = [
            fold_to_symbols(_to_code_points(passage.text)) for passage in self._passages
        ]
        return (
            LeakIndex(symbols, self._rule.edit_share, self._rule.recall)
            if symbols
            else None
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        stream = _Stream(texts)
        candidates = defaultdict(list)
        leaks = [list(self._short.leaks(stream, row)) for row in range(len(texts))]
        if self._index:
            for passage_idx, start, window in self._index.candidates(
                fold_to_symbols(stream.codes)
            ):
                candidates[stream.row_at(window), passage_idx].append(start)
        for (row, passage_idx), starts in sorted(candidates.items()):
            leaks[row] += self._confirmed(stream, row, passage_idx, starts)
        return pa.array(map(_deduplicate_leaks, leaks), pa.list_(LEAK_ARROW_TYPE))

    def _confirmed(
        self, stream: "_Stream", row: int, passage_idx: int, starts: list[int]
    ):
        passage = self._passages[passage_idx]
        max_edits = int(allowed_edits(len(passage.text), self._rule.edit_share))
        padding, regions = max_edits + 2 * STRIDE, []
        for start in sorted(starts):
            if not regions or start - regions[-1][0] > len(passage.text) // 2:
                regions.append([start, start])
            regions[-1][1] = start
        for first, last in regions:
            low = max(first - padding, stream.bounds[row])
            high = min(last + len(passage.text) + padding, stream.bounds[row + 1])
            edits, start, end = find_closest_substring(
                passage.text, stream.text(low, high)
            )
            if edits <= max_edits:
                span = (
                    stream.original(row, low + start),
                    stream.original(row, low + end - 1) + 1,
                )
                yield passage.item_id, passage.line_no, edits, *span


class _ShortPassages:
    """Matches passages that are too short for a window.

    A passage that allows k edits is split into k + 1 segments. By the pigeonhole principle, at
    least one of them appears unchanged in any match.
    """

    def __init__(self, passages: Sequence[Passage], edit_share: float):
        self._parts = ahocorasick.Automaton()
        for passage in passages:
            length = len(passage.text)
            num_segments = int(allowed_edits(length, edit_share)) + 1
            for start, end in pairwise(
                length * i // num_segments for i in range(num_segments + 1)
            ):
                segment = passage.text[start:end]
                self._parts.add_word(
                    segment,
                    [*self._parts.get(segment, ()), (passage, num_segments - 1, end)],
                )
        self._parts.make_automaton()

    def leaks(self, stream: "_Stream", row: int) -> Iterator[tuple]:
        if not len(self._parts):
            return
        row_start = stream.bounds[row]
        text = stream.text(row_start, stream.bounds[row + 1])
        for last_idx, candidates in self._parts.iter(text):
            for passage, max_edits, segment_end in candidates:
                if match := _find_closest_word_span(
                    passage.text, text, last_idx + 1 - segment_end, max_edits
                ):
                    edits, start, end = match
                    start, end = (
                        stream.original(row, row_start + offset)
                        for offset in (start, end - 1)
                    )
                    yield passage.item_id, passage.line_no, edits, start, end + 1


def _find_closest_word_span(
    pattern: str, text: str, approx_start: int, max_edits: int
) -> tuple[int, int, int] | None:
    """Return the edit distance and span of the best whole-word match near ``approx_start``.

    Return None if no span is within ``max_edits`` of ``pattern``.
    """

    def find_word_boundaries(center: int) -> list[int]:
        positions = range(
            max(center - max_edits, 0), min(center + max_edits, len(text)) + 1
        )
        return [
            position
            for position in positions
            if not MID_WORD_PATTERN.match(text, position)
        ]

    spans = product(
        find_word_boundaries(approx_start),
        find_word_boundaries(approx_start + len(pattern)),
    )
    candidates = (
        (edit_distance(pattern, text[start:end]), start, end) for start, end in spans
    )
    return min((match for match in candidates if match[0] <= max_edits), default=None)


class _Stream:
    """Concatenated texts as lowercase code points, with whitespace runs collapsed to one space."""

    def __init__(self, texts: pa.Array):
        lowercased = to_python_strings(pc.utf8_lower(texts))
        self._original_bounds = sizes_to_offsets(list(map(len, lowercased)))
        codes = np.maximum(_to_code_points("".join(lowercased)), ord(" "))
        is_space = codes == ord(" ")
        dropped = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self._gaps = dropped - np.arange(len(dropped))
        self.codes = np.delete(codes, dropped)
        self.bounds = self._original_bounds - np.searchsorted(
            dropped, self._original_bounds
        )

    def text(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")

    def row_at(self, position: int) -> int:
        return int(self.bounds.searchsorted(position, "right")) - 1

    def original(self, row: int, position: int) -> int:
        dropped_before = self._gaps.searchsorted(position, "right")
        return int(position + dropped_before - self._original_bounds[row])


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _passages(items: Sequence[tuple[int, str]], rule: LeakRule) -> Iterator[Passage]:
    for item_id, text in items:
        stream = _Stream(pa.array([text, *text.split("\n")]))
        full_text, *lines = (
            stream.text(*span).strip() for span in pairwise(stream.bounds)
        )
        if (
            full_text
            and len(full_text) < MIN_PASSAGE_LENGTH
            and len(full_text.split()) < rule.min_words
        ):
            log.warning(
                "Benchmark item %s, %r, is too short to be searched for",
                item_id,
                full_text,
            )
        elif full_text:
            yield Passage(item_id, None, full_text)
        for line_no, line in enumerate(lines, 1):
            if (
                max(rule.min_line_chars, MIN_PASSAGE_LENGTH)
                <= len(line)
                < len(full_text)
            ):
                yield Passage(item_id, line_no, line)


def _deduplicate_leaks(leaks: list[tuple]) -> list[tuple]:
    """Deduplicate leaks and sort them by position.

    Line-level leaks that overlap a full leak of the same item are dropped.
    """
    full_item_spans = defaultdict(list)
    for item_id, line_no, _, start, end in leaks:
        full_item_spans[item_id] += [(start, end)] * (line_no is None)
    return [
        (item_id, line_no, edits, start, end)
        for item_id, line_no, edits, start, end in sorted(
            dict.fromkeys(leaks), key=lambda leak: leak[3:]
        )
        if line_no is None
        or not any(low < end and start < high for low, high in full_item_spans[item_id])
    ]

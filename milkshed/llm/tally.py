"""Aggregate high-cardinality hashed keys across a corpus and return the totals to their documents.

Documents are partitioned into blocks of bounded size. Each block pre-aggregates its keys and sends
them to their hash buckets as packed messages. Each bucket merges the partial aggregates and responds
only for keys that occur in several blocks. A key therefore costs a few bytes of shuffle, and at most
one entry per block even if it is a hot key. Within a bucket, keys are truncated to 32 bits; the
rare keys that collide share their totals.

With very many buckets, a block would have hardly one entry per bucket. Blocks and buckets are then
grouped, and messages are routed through one relay per pair of groups, which keeps them large.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milkshed.workers import enable_pickle_by_value

Columns = Mapping[str, np.ndarray]
MESSAGE_SCHEMA = "receiver int, sender int, entries binary"
MAX_DIRECT_BUCKETS = 4096


@dataclass(frozen=True)
class DistributedAggregator:
    """Aggregates ``fields``, which maps each name to its dtype and the ufunc that reduces it.

    The number of ``buckets`` equals the number of blocks, and each of the ``tasks`` processes
    several of them sequentially.
    """

    buckets: int
    fields: Mapping[str, tuple[type, np.ufunc]]
    tasks: int = 1
    direct_buckets: int = MAX_DIRECT_BUCKETS

    def run(
        self,
        blocks: DataFrame,
        emit: Callable[[pa.Table], tuple[np.ndarray, Columns]],
        finalize: Callable[
            [pa.Table, Callable[[np.ndarray, Columns], Columns]], pa.Table
        ],
        result_schema: str,
    ) -> DataFrame:
        """Aggregate the keys and values from ``emit`` over all blocks, then ``finalize`` each block.

        ``finalize`` receives the block and a function that maps its emitted entries to their totals.
        """

        def pre_aggregate(key, block):
            slots, totals, _ = self._combine(*self._slotted(*emit(block)))
            return self._parcels(slots >> 32, key[0].as_py(), slots, totals)

        def merge_bucket(key, messages):
            senders, entries = self._opened(messages)
            _, totals, inverse = self._combine(entries["key"], entries)
            shared_idx = np.flatnonzero(np.bincount(inverse)[inverse] > 1)
            shared_totals = {
                name: column[inverse[shared_idx]] for name, column in totals.items()
            }
            return self._parcels(
                senders[shared_idx],
                key[0].as_py(),
                entries["key"][shared_idx],
                shared_totals,
            )

        def finalize_block(block, messages):
            return finalize(block, partial(self.totals_of, answers=messages))

        enable_pickle_by_value()
        blocks = blocks.repartition(self.tasks, "block")
        partials = self._relayed(
            blocks.groupBy("block").applyInArrow(pre_aggregate, MESSAGE_SCHEMA)
        )
        responses = self._relayed(self._at_receivers(partials, merge_bucket)).groupBy(
            "receiver"
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(finalize_block, result_schema)
        )

    def totals_of(
        self, keys: np.ndarray, values: Columns, answers: pa.Table | None = None
    ) -> Columns:
        """Return each entry's block-local totals, overridden by any global totals in ``answers``."""
        slots, totals, inverse = self._combine(*self._slotted(keys, values))
        if answers is not None:
            buckets, entries = self._opened(answers)
            shared_idx = np.searchsorted(slots, buckets << 32 | entries["key"])
            for name, column in totals.items():
                column[shared_idx] = entries[name]
        return {name: column[inverse] for name, column in totals.items()}

    @property
    def _entry(self) -> np.dtype:
        value_fields = [(name, dtype) for name, (dtype, _) in self.fields.items()]
        # ``peer`` holds an entry's receiver before the relay, and its sender after the relay.
        peer_field = [("peer", np.int32)] if self._group > 1 else []
        return np.dtype([("key", np.uint32), *peer_field, *value_fields]).newbyteorder(
            "<"
        )

    @property
    def _group(self) -> int:
        return math.isqrt(self.buckets) + 1 if self.buckets > self.direct_buckets else 1

    def _at_receivers(self, messages: DataFrame, handler: Callable) -> DataFrame:
        partitioned = messages.repartitionById(self.tasks, "receiver")
        return partitioned.groupBy("receiver").applyInArrow(handler, MESSAGE_SCHEMA)

    def _relayed(self, messages: DataFrame) -> DataFrame:
        def forward(incoming):
            senders, entries = self._unpacked(incoming)
            order = np.argsort(entries["peer"], stable=True)
            receivers = entries["peer"][order]
            entries = entries[order]
            entries["peer"] = senders[order]
            return _pack_messages(receivers, 0, entries)

        return self._at_receivers(messages, forward) if self._group > 1 else messages

    def _slotted(self, keys: np.ndarray, values: Columns) -> tuple[np.ndarray, Columns]:
        """Map each key to a slot: its bucket in the high 32 bits, followed by its low 32 bits."""
        return ((keys >> 32) % self.buckets << 32 | keys & 0xFFFFFFFF).view(
            np.int64
        ), values

    def _combine(self, slots: np.ndarray, values: Columns):
        """Return the sorted distinct slots, their totals, and each entry's index into them."""
        order = np.argsort(slots)
        sorted_slots = slots[order]
        is_first = np.ones(len(slots), bool)
        is_first[1:] = sorted_slots[1:] != sorted_slots[:-1]
        starts = np.flatnonzero(is_first)
        inverse = np.empty(len(slots), np.int64)
        inverse[order] = np.cumsum(is_first) - 1
        totals = {
            name: ufunc.reduceat(values[name][order].astype(dtype), starts)
            for name, (dtype, ufunc) in self.fields.items()
        }
        return sorted_slots[starts], totals, inverse

    def _parcels(
        self, receivers: np.ndarray, sender: int, keys, totals: Columns
    ) -> pa.Table:
        entries = np.empty(len(keys), self._entry)
        group_size = self._group
        for name, column in {"key": keys, **totals}.items():
            entries[name] = column
        if group_size == 1:
            return _pack_messages(receivers, sender, entries)
        entries["peer"] = receivers
        return _pack_messages(
            sender // group_size * group_size + receivers // group_size, sender, entries
        )

    def _opened(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack messages into each entry's source block or bucket, and the entries themselves."""
        senders, entries = self._unpacked(messages)
        return entries["peer"].astype(np.int64) if self._group > 1 else senders, entries

    def _unpacked(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        payloads = messages["entries"].to_pylist()
        sizes = [len(payload) // self._entry.itemsize for payload in payloads]
        senders = np.repeat(messages["sender"].to_numpy().astype(np.int64), sizes)
        return senders, np.frombuffer(b"".join(payloads), self._entry)


def _pack_messages(receivers: np.ndarray, sender: int, entries: np.ndarray) -> pa.Table:
    """Pack each run of consecutive entries with the same receiver into one message."""
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    payloads = [run.tobytes() for run in np.split(entries, starts)[1:]]
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "entries": pa.array(payloads, pa.binary()),
        }
    )

"""Multi-hop shuffle that finds which of a document block's fingerprints also occur in other blocks.

A sender packs its distinct fingerprints into one packet per bucket and receives flags in the same
order. If every block wrote to every bucket, the packet count would grow quadratically with corpus
size and packets would shrink to single fingerprints. Instead, a sender writes to a bounded number
of buckets, selected by one digit of each fingerprint's routing key (``lots``). Those buckets relay
by the next digit, following a de Bruijn graph, so equal fingerprints are co-located after the last
hop. Each relay deduplicates before forwarding, so frequent fingerprints do not skew any bucket.
"""

from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wordprint.functions.arrays import lengths_to_offsets, ranges
from wordprint.llm import texts

REQUEST_SCHEMA = "sender int, bucket int, prints binary, lots binary, first_ids binary"
_RESPONSE_SCHEMA = "sender int, bucket int, elsewhere binary, earlier binary"


class Route(NamedTuple):
    """A routing plan: ``n_hops`` shuffles of ``n_tasks`` tasks for requests, then for responses."""

    fan_out: int
    n_hops: int
    n_tasks: int
    print_type: type

    @classmethod
    def to(
        cls, n_buckets: int, max_fan_out: int, n_tasks: int, print_type: type
    ) -> "Route":
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2")
        n_hops = next(n_hops for n_hops in count(1) if max_fan_out**n_hops >= n_buckets)
        return cls(ceil(n_buckets ** (1 / n_hops)), n_hops, n_tasks, print_type)

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.n_hops

    def groups(self, df: DataFrame, key: str) -> GroupedData:
        """Group by an integer key, assigning groups round-robin for better balance than hashing."""
        return df.repartitionById(self.n_tasks, df[key]).groupBy(key)

    def answers(self, requests: DataFrame, hop: int = 1) -> GroupedData:
        """Return the responses to ``PacketLayout.questions`` packets, grouped by sender."""
        buckets = self.groups(requests, "bucket")
        if hop == self.n_hops:
            responses = buckets.applyInArrow(
                lambda packets: _ReceivedBucket(packets, self).answers(),
                _RESPONSE_SCHEMA,
            )
        else:
            relayed_requests = buckets.applyInArrow(
                lambda packets: _ReceivedBucket(packets, self).questions(hop + 1),
                REQUEST_SCHEMA,
            )
            responses = buckets.cogroup(
                self.answers(relayed_requests, hop + 1)
            ).applyInArrow(
                lambda packets, relay_responses: _ReceivedBucket(packets, self).answers(
                    relay_responses
                ),
                _RESPONSE_SCHEMA,
            )
        return self.groups(responses, "sender")


class PacketLayout:
    """Partitions a sender's distinct fingerprints into packets by their routing keys (``lots``)."""

    def __init__(self, sender: int, lots: np.ndarray, route: Route) -> None:
        self.sender = sender
        self.lots = lots
        self.route = route
        digits = (lots % route.fan_out).astype(np.min_scalar_type(route.fan_out))
        sizes = np.bincount(digits)
        self.order = np.argsort(digits, kind="stable")
        self.sizes = sizes[sizes > 0]
        self.buckets = sender * route.fan_out % route.n_buckets + np.flatnonzero(sizes)

    def questions(
        self, fingerprints: np.ndarray, first_ids: np.ndarray | None, hop: int = 1
    ) -> pa.Table:
        route, lots = self.route, None
        if hop < route.n_hops:
            lots = (self.lots % route.n_buckets // route.fan_out).astype(np.uint32)
        return pa.table(
            {
                "sender": np.full(len(self.buckets), self.sender, np.int32),
                "bucket": self.buckets.astype(np.int32),
                "prints": self._packed(fingerprints.astype(route.print_type)),
                "lots": self._packed(lots),
                "first_ids": self._packed(first_ids),
            }
        )

    def flags(self, responses: pa.Table, column: str) -> np.ndarray:
        """Unpack one flag per fingerprint from a response column.

        ``elsewhere`` means another sender has the fingerprint; ``earlier`` means another sender
        has it with a smaller id.
        """
        packed, n_bytes = texts.flatten_bytes(
            responses.sort_by("bucket")[column].combine_chunks()
        )
        flags = np.empty(len(self.order), bool)
        flags[self.order] = np.unpackbits(packed)[
            _flag_bit_positions(n_bytes, self.sizes)
        ]
        return flags

    def _packed(self, values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.repeat(b"", len(self.sizes))
        return _to_binary_array(values[self.order], self.sizes * values.itemsize)


class _ReceivedBucket:
    """The packets received by one bucket. Results do not depend on shuffle order."""

    def __init__(self, packets: pa.Table, route: Route) -> None:
        self.packets = packets.sort_by("sender")
        self.route = route
        fingerprints, self.sizes = self._unpacked("prints", route.print_type)
        lots, _ = self._unpacked("lots", np.uint32)
        # Include the routing key so colliding fingerprints are each relayed to their own bucket.
        keys = (
            texts.combine_hashes(lots.astype(np.uint64), fingerprints)
            if len(lots)
            else fingerprints
        )
        self.entries, _ = pd.factorize(keys, size_hint=len(keys))
        self.counts = np.bincount(self.entries)
        self.first_ids = None
        self.ids, _ = self._unpacked("first_ids", np.int64)
        if len(self.ids):
            self.first_ids = min_by_group(self.entries, self.ids, len(self.counts))
        if len(lots):
            first_indices = min_by_group(
                self.entries, np.arange(len(fingerprints)), len(self.counts)
            )
            self.outbox = PacketLayout(
                packets["bucket"][0].as_py(), lots[first_indices], route
            )
            self.prints = fingerprints[first_indices]

    def questions(self, hop: int) -> pa.Table:
        return self.outbox.questions(self.prints, self.first_ids, hop)

    def answers(self, relay_responses: pa.Table | None = None) -> pa.Table:
        """Build responses by combining local matches with ``relay_responses`` from the next hop."""
        flags_by_column = {"elsewhere": (self.counts > 1)[self.entries]}
        if len(self.ids):
            flags_by_column["earlier"] = self.first_ids[self.entries] < self.ids
        else:
            flags_by_column["earlier"] = np.zeros(len(self.entries), bool)

        responses = self.packets.select(["sender", "bucket"])
        n_bytes = (self.sizes + 7) // 8
        bits = np.zeros(8 * n_bytes.sum(), bool)
        bit_positions = _flag_bit_positions(n_bytes, self.sizes)
        for column, flags in flags_by_column.items():
            if relay_responses is not None:
                flags |= self.outbox.flags(relay_responses, column)[self.entries]
            bits[bit_positions] = flags
            responses = responses.append_column(
                column, _to_binary_array(np.packbits(bits), n_bytes)
            )
        return responses

    def _unpacked(self, column: str, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        data, n_bytes = texts.flatten_bytes(self.packets[column].combine_chunks())
        return data.view(dtype), n_bytes // np.dtype(dtype).itemsize


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _flag_bit_positions(n_bytes: np.ndarray, n_flags: np.ndarray) -> np.ndarray:
    """Return the bit offset of each flag in concatenated packets that are padded to whole bytes."""
    return ranges(8 * lengths_to_offsets(n_bytes)[:-1], n_flags)


def _to_binary_array(values: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(n_bytes).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(n_bytes), buffers)

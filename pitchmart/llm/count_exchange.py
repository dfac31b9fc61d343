"""Aggregate token counts across blocks and send each block the global frequency levels of its tokens.

Counts are shuffled to their owning shards as packed arrays, one row per (sender, receiver) pair. With millions of
shards each row would hold a single count, so a sender addresses at most `FAN_OUT` receivers. With more shards
than that, the receivers act as relays: each partially aggregates the counts from a subset of senders for a range of
shards and forwards the request. This limits skew: even a hot token reaches any group at most a few thousand times.

Responses follow the same route in reverse, and only include tokens that were counted more than once.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from pitchmart.llm.ragged import Ragged
from pitchmart.llm.shingles import frequency_level

FAN_OUT = 4096
# Number of bits that identify a slot within a shard, and the dtype of exactly that width.
SLOT_BITS, SLOT_TYPE = 32, np.uint32
COUNT_TYPE, LEVEL_TYPE = np.uint16, np.uint8

# `values` holds counts in a request and frequency levels in a response.
MESSAGE_SCHEMA = "receiver int, sender int, slots binary, values binary"


@dataclass(frozen=True)
class Hop:
    """One routing stage towards the shards. Each range of `span` shards is shared by `span` receivers."""

    span: int

    def ask(self, sender: int, slots: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one sender's requests. `slots` must be distinct and sorted in ascending order."""
        shard_ranges, slots_per_range = np.unique(
            (slots >> SLOT_BITS) // self.span, return_counts=True
        )
        receivers = shard_ranges * self.span + sender % self.span
        counts = np.minimum(counts, np.iinfo(COUNT_TYPE).max).astype(COUNT_TYPE)
        return self._messages(
            sender, receivers, Ragged.from_lengths(slots, slots_per_range), counts
        )

    def pass_on(self, requests: pa.Table, next_hop: "Hop") -> pa.Table:
        """Sum the counts a relay received by slot and build its requests for the next hop."""
        slots, slot_indices = np.unique(
            self._slots(requests, "receiver").values, return_inverse=True
        )
        counts = np.bincount(
            slot_indices, _unpack_binary(requests, "values", COUNT_TYPE).values
        )
        return next_hop.ask(requests["receiver"][0].as_py(), slots, counts)

    def answer(self, requests: pa.Table) -> pa.Table:
        """Build a shard's responses. `requests` must contain all counts for the shard's slots."""
        slots = self._slots(requests, "receiver")
        slot_indices, _ = pd.factorize(slots.values.astype(SLOT_TYPE))
        totals = np.bincount(
            slot_indices, _unpack_binary(requests, "values", COUNT_TYPE).values
        )
        return self._reply(requests, slots, frequency_level(totals)[slot_indices])

    def pass_back(
        self, requests: pa.Table, responses: pa.Table, next_hop: "Hop"
    ) -> pa.Table:
        """Build a relay's responses from those it received from the next hop."""
        slots = self._slots(requests, "receiver")
        return self._reply(requests, slots, next_hop.levels(responses, slots.values))

    def levels(self, responses: pa.Table, slots: np.ndarray) -> np.ndarray:
        """Look up each slot's frequency level in the responses to a sender, defaulting to 0 for missing slots."""
        indices = pd.Index(self._slots(responses, "sender").values).get_indexer(slots)
        return np.append(
            _unpack_binary(responses, "values", LEVEL_TYPE).values, LEVEL_TYPE(0)
        )[indices]

    @property
    def _slot_type(self) -> type:
        """The dtype of serialized slots. Messages to or from a single shard omit the shard id from each slot."""
        return SLOT_TYPE if self.span == 1 else np.int64

    def _slots(self, messages: pa.Table, shard_column: str) -> Ragged:
        slots = _unpack_binary(messages, "slots", self._slot_type)
        if self.span > 1:
            return slots
        shard_ids = messages[shard_column].to_numpy().astype(np.int64)
        return Ragged(
            np.repeat(shard_ids << SLOT_BITS, slots.lengths) | slots.values,
            slots.offsets,
        )

    def _reply(self, requests: pa.Table, slots: Ragged, levels: np.ndarray) -> pa.Table:
        repeated_slots = slots.where(levels > 0)
        responder = requests["receiver"][0].as_py()
        responses = self._messages(
            responder, requests["sender"].to_numpy(), repeated_slots, levels[levels > 0]
        )
        return responses.filter(repeated_slots.lengths > 0)

    def _messages(
        self, sender: int, receivers: np.ndarray, slots: Ragged, values: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "receiver": receivers.astype(np.int32),
                "sender": np.full(len(receivers), sender, np.int32),
                "slots": _pack_binary(
                    slots.values.astype(self._slot_type), slots.offsets
                ),
                "values": _pack_binary(values, slots.offsets),
            }
        )


def compute_token_slots(tokens: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit token to its counter slot, with the shard id in the bits above `SLOT_BITS`."""
    shard_ids = ((tokens >> SLOT_BITS) * num_shards) >> SLOT_BITS
    return ((shard_ids << SLOT_BITS) | tokens.astype(SLOT_TYPE)).view(np.int64)


def plan_hops(num_shards: int, fan_out: int = FAN_OUT) -> list[Hop]:
    """Plan the fewest hops that reach `num_shards` shards, each with a similar fan-out of at most `fan_out`."""
    if fan_out < 2:
        raise ValueError("a sender must be able to address at least two receivers")
    num_hops = next(n for n in count(1) if fan_out**n >= num_shards)
    hop_fan_out = min(fan_out, math.ceil(num_shards ** (1 / num_hops)))
    return [
        Hop(hop_fan_out**remaining_hops) for remaining_hops in reversed(range(num_hops))
    ]


def exchange_counts(requests: DataFrame, hops: list[Hop], tasks: int) -> GroupedData:
    """Route the first hop's requests to the shards and return the responses, grouped by requester."""

    def group_by_receiver(messages: DataFrame) -> GroupedData:
        return messages.repartitionById(tasks, "receiver").groupBy("receiver")

    hop, *remaining_hops = hops
    grouped_requests = group_by_receiver(requests)
    if not remaining_hops:
        return group_by_receiver(
            grouped_requests.applyInArrow(lambda req: hop.answer(req), MESSAGE_SCHEMA)
        )
    next_hop = remaining_hops[0]
    forwarded_requests = grouped_requests.applyInArrow(
        lambda req: hop.pass_on(req, next_hop), MESSAGE_SCHEMA
    )
    cogroups = grouped_requests.cogroup(
        exchange_counts(forwarded_requests, remaining_hops, tasks)
    )
    return group_by_receiver(
        cogroups.applyInArrow(
            lambda req, res: hop.pass_back(req, res, next_hop), MESSAGE_SCHEMA
        )
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Ragged(values, offsets).to_bytes().cast(pa.binary())


def _unpack_binary(messages: pa.Table, column: str, dtype: type) -> Ragged:
    return Ragged.from_bytes(messages[column].combine_chunks(), dtype)

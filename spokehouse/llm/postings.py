"""Group equal fingerprints across a corpus and route the resulting matches back to each document.

A corpus has about as many fingerprints as words, so one Spark row per fingerprint would be several times larger than
the text. Postings are therefore packed into one row per sender and bucket, at a few bytes each. A ``settle`` function
combines them before every shuffle and after the last one, so each sender emits a fingerprint only once, even if it
occurs in every document.

With more than ``FAN_OUT`` buckets, the packed rows would shrink to single postings. In that case the shuffle runs in
several stages, each of which narrows the key range by that factor while keeping all groups equally small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokehouse.llm.batches import arrow_schema, prepare_session, iter_slices
from spokehouse.llm.words import (
    to_binary_array,
    to_byte_buffer,
    extend_fingerprints,
    run_starts,
)

BUCKET_POSTINGS = 1_000_000
FAN_OUT = 1024

_PACKED_SCHEMA = "lane long, bucket long, is_finding boolean, base long, layout string, records binary"


class Postings(NamedTuple):
    """Parallel 64-bit arrays: grouping key (``key``), document id (``holder``) and non-negative payload (``note``)."""

    key: np.ndarray
    holder: np.ndarray
    note: np.ndarray

    @classmethod
    def joined(cls, *parts: Postings) -> Postings:
        """Concatenate the given postings."""
        return cls(
            *map(
                np.concatenate, zip([np.empty(0, np.int64)] * len(cls._fields), *parts)
            )
        )

    def take(self, indices: np.ndarray) -> Postings:
        """Return the postings at the given indices."""
        return Postings(*(column[indices] for column in self))

    def without(self, indices: np.ndarray) -> Postings:
        """Return all postings except those at the given indices."""
        return Postings(*(np.delete(column, indices) for column in self))

    def recurring(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of postings with duplicate keys and, for each, the index of its key's first posting.

        Postings with the same key are ordered by ``holder``, then ``note``.
        """
        order = np.argsort(self.key)
        is_run_start = run_starts(self.key[order])
        indices = order[~(is_run_start & np.roll(is_run_start, -1))]
        indices = indices[np.lexsort(self.take(indices)[::-1])]
        is_run_start = run_starts(self.key[indices])
        return indices, indices[is_run_start][np.cumsum(is_run_start) - 1]


@dataclass(frozen=True)
class MatchingSteps:
    """The map, combine and finalize steps of a fingerprint matching job.

    Attributes:
        emit: Maps a batch of ids and texts to postings keyed by fingerprint.
        settle: Returns the postings that still need to be compared with others, and the matches found so far. A match
            is a posting keyed by the id of the document it refers to.
        conclude: Aggregates all matches for a set of documents into the columns of ``schema``.
    """

    emit: Callable[[np.ndarray, pa.Array], Postings]
    settle: Callable[[Postings], tuple[Postings, Postings]]
    conclude: Callable[[Postings], Mapping[str, Any]]
    schema: str

    def run(self, docs: DataFrame, n_postings: int) -> DataFrame:
        """Run the job on rows of ``id`` and ``text``. ``n_postings`` is an estimate that sets the bucket count."""
        prepare_session(docs.sparkSession)
        stages = _plan_shuffle_stages(max(1, math.ceil(n_postings / BUCKET_POSTINGS)))
        output_schema = arrow_schema(self.schema)

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    postings = self.emit(
                        batch["id"][row_slice].to_numpy(), batch["text"][row_slice]
                    )
                    salt = int(postings.key.sum() ^ postings.holder.sum())
                    yield from stages[0].send(salt, *self.settle(postings)).to_batches()

        def combine_postings(
            postings: Postings, matches: Postings
        ) -> tuple[Postings, Postings]:
            pending, new_matches = self.settle(postings)
            return pending, Postings.joined(matches, new_matches)

        def route_matches_to_docs(
            postings: Postings, matches: Postings
        ) -> tuple[Postings, Postings]:
            return combine_postings(postings, matches)[1], Postings.joined()

        def finalize_group(group: pa.Table) -> pa.Table:
            return pa.table(self.conclude(_unpack(group)), output_schema)

        # A task's output depends on which rows share a slice. Sorting keeps it deterministic across task retries.
        packed = (
            docs.select("id", "text")
            .sortWithinPartitions("id", "text")
            .mapInArrow(emit_postings, _PACKED_SCHEMA)
        )
        for stage in stages[1:]:
            packed = stage.after(packed, combine_postings)
        packed = stages[0].after(packed, route_matches_to_docs)
        for stage in stages[1:]:
            packed = stage.after(packed, lambda *args: args)
        return packed.groupBy("lane", "bucket").applyInArrow(
            finalize_group, self.schema
        )


@dataclass(frozen=True)
class _ShuffleStage:
    """A shuffle into ``buckets`` key ranges, each salted into ``lanes`` groups."""

    buckets: int
    lanes: int
    schema: pa.Schema

    def after(
        self,
        packed: DataFrame,
        step: Callable[[Postings, Postings], tuple[Postings, Postings]],
    ) -> DataFrame:
        """Group the previous stage's output, apply ``step`` to its postings and matches, and repack for this stage."""

        def process_group(group: pa.Table) -> pa.Table:
            unpacked = (
                _unpack(group.filter(pc.equal(group["is_finding"], is_match)))
                for is_match in (False, True)
            )
            return self.send(
                group["lane"][0].as_py() + group["bucket"][0].as_py(), *step(*unpacked)
            )

        return packed.groupBy("lane", "bucket").applyInArrow(
            process_group, _PACKED_SCHEMA
        )

    def send(self, salt: int, postings: Postings, matches: Postings) -> pa.Table:
        """Pack postings and matches into rows. Early matches are carried forward until all matches are found."""
        tables = [self.schema.empty_table()]
        for is_match, records in ((False, postings), (True, matches)):
            if len(records.key):
                columns, metadata = _pack(records, self.buckets)
                metadata |= {"lane": salt % self.lanes, "is_finding": is_match}
                columns |= {
                    name: pa.repeat(value, len(columns["bucket"]))
                    for name, value in metadata.items()
                }
                tables.append(pa.table(columns, self.schema))
        return pa.concat_tables(tables)


def _plan_shuffle_stages(n_buckets: int) -> list[_ShuffleStage]:
    bucket_counts = [min(FAN_OUT, n_buckets)]
    while bucket_counts[-1] < n_buckets:
        bucket_counts.append(min(bucket_counts[-1] * FAN_OUT, n_buckets))
    return [
        _ShuffleStage(count, math.ceil(n_buckets / count), arrow_schema(_PACKED_SCHEMA))
        for count in bucket_counts
    ]


def _pack(postings: Postings, n_buckets: int) -> tuple[dict[str, Any], dict[str, Any]]:
    """Serialize postings by bucket, returning the records and the metadata needed to decode them.

    Document ids and payloads use the narrowest integer type that fits their range.
    """
    base = postings.holder.min()
    deltas = (postings.holder - base).view(np.uint64)
    layout = f"<i8,<u{np.min_scalar_type(deltas.max()).itemsize},<u{np.min_scalar_type(postings.note.max()).itemsize}"
    shift = np.uint64(32)
    bucket = (
        extend_fingerprints(postings.key.view(np.uint64), np.uint64(0)) >> shift
    ) * np.uint64(n_buckets) >> shift
    order = np.argsort(bucket.astype(np.min_scalar_type(n_buckets)), kind="stable")
    records = np.rec.fromarrays(
        [postings.key[order], deltas[order], postings.note[order]], dtype=layout
    )
    starts = np.flatnonzero(run_starts(bucket[order]))
    content = to_binary_array(
        np.frombuffer(records, np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return {"bucket": bucket[order[starts]].astype(np.int64), "records": content}, {
        "base": int(base),
        "layout": layout,
    }


def _unpack(packed: pa.Table) -> Postings:
    parts = []
    for layout in pc.unique(packed["layout"]).to_pylist():
        rows = packed.filter(pc.equal(packed["layout"], layout))
        content, offsets = to_byte_buffer(rows["records"].combine_chunks())
        records = content.view(layout)
        bases = np.repeat(rows["base"].to_numpy(), np.diff(offsets) // records.itemsize)
        parts.append(
            Postings(
                records["f0"],
                records["f1"].astype(np.int64) + bases,
                records["f2"].astype(np.int64),
            )
        )
    return Postings.joined(*parts)

"""Pack documents into training sequences that each contain the target mixture of sources.

Each source is a token queue, scheduled with deficit round-robin: in each round a queue receives its share
of one sequence as credit, emits as many whole tokens as that credit covers, and carries the remainder over
as its deficit. The resulting token stream is split into full sequences.

A queue's emitted token count and deficit can be computed directly from the round number. Each partition
of sequences therefore starts with exactly the deficits left by the previous partition without depending
on its output, and the result matches a single scheduler run over the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import sumprod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.documents import doc_id, text_or_empty
from hashmark.llm.scratch import ScratchSpace, store
from hashmark.llm.tokenizing import Encoder, load_encoder
from hashmark.llm.vectors import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_starts,
    split_batches_by_bytes,
    sorted_distinct,
)
from hashmark.operators.joins import broadcast_if_small, left_join_lookup
from hashmark.operators.ordering import with_row_number, running_total

SEQUENCE_LENGTH = 1024
PARTITION_TOKENS = 2**21

PIECE_TYPE = "struct<doc_id: long, source: string, start: long, length: long, doc_tokens: long, offset: long>"

# A partition's slice of a run: ``count`` tokens, starting at offset ``first`` in the queue and ``skip`` in the run.
_SLICE_COLUMNS = ["run", "queue", "part", "first", "skip", "count"]

# A position in the output stream: (round, queue, token index within the queue).
Cut = tuple[int, int, int]

# Credit is stored in fixed point, with this many units per token, so that sums are exact.
_CREDIT_SCALE = 2**32
_BATCH_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class DeficitRoundRobinSchedule:
    """Deficit round-robin schedule for queues that hold ``totals`` tokens and receive ``quanta`` credit per round.

    Each entry represents ``counts`` identical queues, numbered consecutively from ``firsts``. Every queue has its
    own deficit, but the schedule grows only with the number of distinct queue sizes, which is at most about the
    square root of the total token count.
    """

    totals: tuple[int, ...]
    quanta: tuple[int, ...]
    counts: tuple[int, ...]
    firsts: tuple[int, ...]

    @classmethod
    def of(
        cls,
        totals: list[int],
        weights: list[float],
        counts: list[int],
        round_tokens: int,
    ) -> DeficitRoundRobinSchedule:
        """Build a schedule that emits ``round_tokens`` tokens per round in proportion to ``weights``."""
        total_weight = sum(weight * count for weight, count in zip(weights, counts))
        quanta = (
            max(1, round(weight / total_weight * round_tokens * _CREDIT_SCALE))
            for weight in weights
        )
        return cls(
            tuple(totals),
            tuple(quanta),
            tuple(counts),
            tuple(accumulate(counts, initial=0)),
        )

    def sent_after(self, rounds: int) -> list[int]:
        """Return, for each entry, the number of tokens emitted per queue after ``rounds`` complete rounds."""
        return [
            min(total, rounds * quantum // _CREDIT_SCALE)
            for total, quantum in zip(self.totals, self.quanta)
        ]

    def quantum_of(self, queue: int) -> int:
        """Return the credit that a queue receives per round."""
        return self.quanta[bisect_right(self.firsts, queue) - 1]

    def round_of(self, queue: int, token_index: int) -> int:
        """Return the round in which a queue emits the given token. Rounds and token indices are zero-based."""
        return ((token_index + 1) * _CREDIT_SCALE - 1) // self.quantum_of(queue)

    def cut_at(self, position: int) -> Cut:
        """Return the round, queue and token index at a zero-based ``position`` in the output stream."""
        last_round = max(
            self.round_of(queue, total - 1)
            for queue, total in zip(self.firsts, self.totals)
        )
        rounds = (
            bisect_right(
                range(last_round + 1),
                position,
                key=lambda n: sumprod(self.sent_after(n), self.counts),
            )
            - 1
        )
        sent = self.sent_after(rounds)
        remaining = position - sumprod(sent, self.counts)
        for first_queue, count, before, after in zip(
            self.firsts, self.counts, sent, self.sent_after(rounds + 1)
        ):
            turn_size = after - before
            if remaining < turn_size * count:
                return (
                    rounds,
                    first_queue + remaining // turn_size,
                    before + remaining % turn_size,
                )
            remaining -= turn_size * count
        raise IndexError("the position is past the last token")

    def sent_before(self, queue: int, cut: Cut) -> int:
        """Return the number of tokens a queue emits before ``cut``, assuming the queue is not exhausted."""
        rounds, cut_queue, token_index = cut
        return (
            token_index
            if queue == cut_queue
            else (rounds + (queue < cut_queue))
            * self.quantum_of(queue)
            // _CREDIT_SCALE
        )

    def turns(
        self, queue: int, first_token: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rounds in which a queue emits ``count`` tokens from ``first_token``, and the count per round."""
        quantum = self.quantum_of(queue)
        start_round = self.round_of(queue, first_token)
        deficit = start_round * quantum - first_token * _CREDIT_SCALE
        if quantum < _CREDIT_SCALE:
            # Most rounds only add to the deficit, so enumerate tokens instead of rounds.
            return start_round + (
                np.arange(1, count + 1) * _CREDIT_SCALE - deficit - 1
            ) // quantum, np.ones(count, np.int64)
        rounds = np.arange(
            self.round_of(queue, first_token + count - 1) - start_round + 1
        )
        return start_round + rounds, np.diff(
            np.minimum((deficit + (rounds + 1) * quantum) // _CREDIT_SCALE, count),
            prepend=0,
        )

    def progress(self, rounds: np.ndarray | int) -> np.ndarray:
        """Return the total tokens emitted after ``rounds``, allowing fractional tokens. Non-decreasing in ``rounds``."""
        breakpoints, sent = self._dry_points
        return np.minimum(
            np.interp(rounds, breakpoints, sent),
            sent.take(np.searchsorted(breakpoints, rounds), mode="clip"),
        )

    @cached_property
    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The breakpoints of ``progress`` (round 0 and each round where queues are exhausted) and its value at each."""
        rates = np.array(self.quanta) / _CREDIT_SCALE
        breakpoints = np.array(self.totals) / rates
        order = np.argsort(breakpoints)
        breakpoints = np.append(0, breakpoints[order])
        rates = np.cumsum((rates * self.counts)[order[::-1]])[::-1]
        return breakpoints, np.append(0, np.cumsum(rates * np.diff(breakpoints)))


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    weights: Mapping[str | None, float] | None = None,
    length: int = SEQUENCE_LENGTH,
    max_queues: int | None = None,
    partition_tokens: int = PARTITION_TOKENS,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Pack all tokens into sequences with columns ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.

    ``input_ids`` holds little-endian 32-bit ids. Every sequence except the last is full. The last is padded with
    ``end_id``, unless its length is a power of two. Each token is used once, so when a source is exhausted, its
    share is redistributed proportionally among the others. Each queue emits its documents in input order. Within a
    round, sources with an explicit weight come first, then sources are ordered by descending size and by name,
    with nulls first.

    Null text is treated as empty and produces only the end id. A null source is treated as its own source, and null
    ids are passed through. Duplicate rows are not removed. A very long text is tokenized in a single task and split
    across as many sequences as needed. Other columns are ignored, and empty input produces no rows.

    Args:
        weights: the relative share of each ``source``. Sources that are not listed default to their share of all
            tokens, so without any weights all queues are exhausted at the same time.
        max_queues: the number of largest sources that get a dedicated queue, in addition to those with an explicit
            weight. All remaining sources share one queue. By default every source has its own queue.
        partition_tokens: the approximate number of tokens packed per partition. Does not affect the result.
        scratch: stores the intermediate tokens that the result reads. Pass it only if the result is consumed
            inside that scratch space's block. By default the tokens remain in the shared directory.
    """
    if length < 1 or any(not weight > 0 for weight in (weights or {}).values()):
        raise ValueError("the length and all weights must be positive")
    encoder = load_encoder(docs.sparkSession, tokenizer_path, end_id)
    texts_df = docs.select(
        doc_id(),
        F.col("source").cast("string"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    schema = "source string, n_tokens long, doc_ids array<long>, doc_tokens array<long>, ids binary"
    runs_df = texts_df.mapInArrow(partial(_tokenize, encoder), schema)
    materialize = scratch.store if scratch else store
    runs_df = materialize(runs_df.withColumn("run", F.monotonically_increasing_id()))

    queues_df, schedule = _plan_queues(runs_df, weights or {}, length, max_queues)
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("key")
    queued_df = left_join_lookup(
        runs_df.select("run", "n_tokens", join_key),
        queues_df.select(join_key, "queue"),
        ["key"],
    ).drop("key")
    span = max(1, partition_tokens // length) * length
    slices_df = _assign_run_slices(
        running_total(queued_df, ["queue"], ["run"], "n_tokens"), schedule, span
    )

    id_bytes = encoder.dtype.itemsize
    sliced_ids = F.substring(
        "ids",
        (F.col("skip") * id_bytes + 1).cast("int"),
        (F.col("count") * id_bytes).cast("int"),
    )
    sliced_runs_df = runs_df.join(
        broadcast_if_small(materialize(slices_df)), "run"
    ).withColumn("ids", sliced_ids)
    return sliced_runs_df.groupBy("part").applyInArrow(
        lambda table: _pack_partition(
            table, schedule, span, length, encoder.dtype, end_id
        ),
        f"sequence_id long, n_tokens long, input_ids binary, pieces array<{PIECE_TYPE}>",
    )


def _tokenize(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each batch into one run of concatenated tokens per source."""
    for batch in split_batches_by_bytes(batches, max_bytes=_BATCH_BYTES):
        batch = batch.sort_by("source")
        ids, offsets = encoder.encode(batch["text"])
        source_starts = run_starts(
            pc.dictionary_encode(
                batch["source"], null_encoding="encode"
            ).indices.to_numpy()
        )
        bounds = np.append(source_starts, batch.num_rows)
        yield pa.record_batch(
            {
                "source": batch["source"].take(source_starts),
                "n_tokens": np.diff(offsets[bounds]),
                "doc_ids": list_array(batch["doc_id"], bounds),
                "doc_tokens": list_array(np.diff(offsets), bounds),
                "ids": binary_array(ids, offsets[bounds]),
            }
        )


def _plan_queues(
    runs_df: DataFrame,
    weights: Mapping[str | None, float],
    length: int,
    max_queues: int | None,
) -> tuple[DataFrame, DeficitRoundRobinSchedule]:
    """Assign each ``source`` a ``queue`` (weighted sources first, then by descending size) and build the schedule."""
    sizes_df = runs_df.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    has_weight = F.coalesce(
        F.col("source").isin([name for name in weights if name is not None]),
        F.lit(False),
    )
    has_weight |= F.isnull("source") & F.lit(None in weights)
    ranked_df = with_row_number(
        sizes_df.withColumn("named", has_weight),
        [F.desc("named"), F.desc("tokens"), "source"],
    )
    overflow_queue = F.lit(
        None if max_queues is None else max_queues + len(weights)
    ).cast("long")
    queues_df = ranked_df.withColumn("queue", F.least("row_no", overflow_queue))
    weighted_totals = dict(
        queues_df.filter("named").orderBy("queue").select("source", "tokens").collect()
    )
    unweighted_df = (
        queues_df.filter("NOT named")
        .groupBy("queue")
        .agg(F.sum("tokens").alias("tokens"))
    )
    grouped_by_size = unweighted_df.groupBy("tokens", F.col("queue") == overflow_queue)
    entries = (
        grouped_by_size.agg(F.min("queue").alias("first"), F.count("*").alias("queues"))
        .orderBy("first")
        .collect()
    )
    # Rescale the explicit weights so that they sum to the total token count of their sources.
    scale = sum(weighted_totals.values()) / (
        sum(weights[source] for source in weighted_totals) or 1
    )
    unweighted_totals = [entry.tokens for entry in entries]
    queue_weights = [
        weights[source] * scale for source in weighted_totals
    ] + unweighted_totals
    counts = [1] * len(weighted_totals) + [entry.queues for entry in entries]
    return queues_df, DeficitRoundRobinSchedule.of(
        [*weighted_totals.values(), *unweighted_totals], queue_weights, counts, length
    )


def _assign_run_slices(
    runs_df: DataFrame, schedule: DeficitRoundRobinSchedule, span: int
) -> DataFrame:
    """Slice the runs into partitions of ``span`` tokens, using a range join on the rounds that each covers.

    Rounds are binned into zones of about one partition's tokens, so a run is only joined to nearby partitions.
    """
    partitions_df = runs_df.sparkSession.range(
        -(-sumprod(schedule.totals, schedule.counts) // span)
    )
    partition_schema = "zone long, part long, opening array<long>, closing array<long>"
    partitions_df = partitions_df.mapInArrow(
        partial(_partitions_by_zone, schedule, span), partition_schema
    )
    runs_df = runs_df.selectExpr(
        "run", "queue", "running_total - n_tokens AS begin", "n_tokens"
    )
    run_schema = "run long, queue long, begin long, n_tokens long, zone long"
    # Force a sort-merge join: Spark underestimates the size of partitions_df and would broadcast it,
    # which also requires two Python workers per task.
    joined_df = runs_df.mapInArrow(
        partial(_runs_by_zone, schedule, span), run_schema
    ).join(partitions_df.hint("merge"), "zone")
    return joined_df.mapInArrow(
        partial(_compute_overlaps, schedule, span),
        ", ".join(f"{name} long" for name in _SLICE_COLUMNS),
    )


def _partitions_by_zone(
    schedule: DeficitRoundRobinSchedule, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each partition into one row per zone it spans, with the positions of its first and last tokens."""
    total_tokens = sumprod(schedule.totals, schedule.counts)
    for batch in batches:
        rows = []
        for part in batch["id"].to_pylist():
            first_cut, last_cut = schedule.cut_at(part * span), schedule.cut_at(
                min((part + 1) * span, total_tokens) - 1
            )
            first_zone, last_zone = (
                int(schedule.progress(cut[0]) // span) for cut in (first_cut, last_cut)
            )
            rows += (
                dict(zone=zone, part=part, opening=first_cut, closing=last_cut)
                for zone in range(first_zone, last_zone + 1)
            )
        yield pa.RecordBatch.from_pylist(rows)


def _runs_by_zone(
    schedule: DeficitRoundRobinSchedule, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each run into one row per zone in which it emits a token."""
    for batch in batches:
        token_ranges = zip(
            *(batch[name].to_pylist() for name in ("queue", "begin", "n_tokens"))
        )
        zones = [
            sorted_distinct(schedule.progress(schedule.turns(*token_range)[0]) // span)
            for token_range in token_ranges
        ]
        yield batch.take(sizes_to_segment_ids(list(map(len, zones)))).append_column(
            "zone", np.concatenate(zones).astype(np.int64)
        )


def _compute_overlaps(
    schedule: DeficitRoundRobinSchedule, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slices = []
        for row in batch.to_pylist():
            queue, run_start, (last_round, last_queue, last_token) = (
                row["queue"],
                row["begin"],
                row["closing"],
            )
            start = max(run_start, schedule.sent_before(queue, row["opening"]))
            end = min(
                run_start + row["n_tokens"],
                schedule.sent_before(queue, (last_round, last_queue, last_token + 1)),
            )
            # A run and a partition can match in several zones. Deduplicate by keeping the zone of their first common token.
            if (
                start < end
                and schedule.progress(schedule.round_of(queue, start)) // span
                == row["zone"]
            ):
                slices.append(
                    (
                        row["run"],
                        queue,
                        row["part"],
                        start,
                        start - run_start,
                        end - start,
                    )
                )
        yield pa.record_batch(
            list(np.array(slices, np.int64).reshape(-1, len(_SLICE_COLUMNS)).T),
            _SLICE_COLUMNS,
        )


def _pack_partition(
    slices: pa.Table,
    schedule: DeficitRoundRobinSchedule,
    span: int,
    length: int,
    dtype: np.dtype,
    pad_id: int,
) -> pa.Table:
    """Interleave one partition's tokens according to the schedule and split them into sequences.

    Input positions index the tokens concatenated queue by queue; output positions index them in scheduled order.
    """
    slices = (
        slices.sort_by([("queue", "ascending"), ("first", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    queues = slices["queue"].to_numpy()
    counts = slices["count"].to_numpy()
    queue_starts = run_starts(queues)
    first_tokens = slices["first"].take(queue_starts).to_pylist()
    totals = np.add.reduceat(counts, queue_starts).tolist()
    token_ranges = zip(queues[queue_starts].tolist(), first_tokens, totals)
    rounds, sizes = np.concatenate(
        [schedule.turns(*token_range) for token_range in token_ranges], axis=1
    )
    order = np.argsort(rounds, kind="stable")
    turn_input_pos = sizes_to_offsets(sizes)[:-1]
    turn_output_pos = np.empty_like(sizes)
    turn_output_pos[order] = sizes_to_offsets(sizes[order])[:-1]
    ids = (
        flatten_bytes(slices["ids"])[0]
        .view(dtype)[ranges(turn_input_pos[order], sizes[order])]
        .astype("<u4")
    )

    # Start a new piece at every turn, document and sequence boundary.
    doc_input_pos, docs = _locate_documents(slices)
    turn_indices = np.searchsorted(turn_input_pos, doc_input_pos, side="right") - 1
    sequence_starts = np.arange(0, len(ids), length)
    output_pos = sorted_distinct(
        np.concatenate(
            [
                turn_output_pos,
                (turn_output_pos - turn_input_pos)[turn_indices] + doc_input_pos,
                sequence_starts,
            ]
        )
    )
    turn_indices = order[
        np.searchsorted(turn_output_pos[order], output_pos, side="right") - 1
    ]
    input_pos = output_pos + (turn_input_pos - turn_output_pos)[turn_indices]
    doc_indices = np.searchsorted(doc_input_pos, input_pos, side="right") - 1
    # Merge contiguous pieces: a queue's turns are back to back once the other queues are exhausted.
    merged_starts = run_starts(
        doc_indices, output_pos - input_pos, output_pos // length
    )
    output_pos = output_pos[merged_starts]
    input_pos = input_pos[merged_starts]
    doc_indices = doc_indices[merged_starts]
    docs = docs.take(doc_indices)
    pieces = {
        "doc_id": docs["doc_id"],
        "source": docs["source"],
        "start": docs["start"].to_numpy() + input_pos - doc_input_pos[doc_indices],
        "length": np.diff(output_pos, append=len(ids)),
        "doc_tokens": docs["doc_tokens"],
        "offset": output_pos % length,
    }

    bounds = np.append(sequence_starts, len(ids))
    padding = 0 if (len(ids) % length).bit_count() == 1 else -len(ids) % length
    return pa.table(
        {
            "sequence_id": (slices["part"][0].as_py() * span + sequence_starts)
            // length,
            "n_tokens": np.diff(bounds),
            "input_ids": binary_array(
                np.pad(ids, (0, padding), constant_values=pad_id),
                np.append(sequence_starts, len(ids) + padding),
            ),
            "pieces": list_array(
                pa.record_batch(pieces).to_struct_array(),
                np.searchsorted(output_pos, bounds),
            ),
        }
    )


def _locate_documents(slices: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the input positions and metadata of the documents that overlap the slices.

    Each position is that of the first overlapping token, and ``start`` is that token's offset within its document.
    """
    slice_indices = sizes_to_segment_ids(
        slices["doc_tokens"].value_lengths().to_numpy()
    )
    doc_tokens = slices["doc_tokens"].flatten().to_numpy()
    counts = slices["count"].to_numpy()
    slice_starts = (
        sizes_to_offsets(slices["n_tokens"].to_numpy())[:-1] + slices["skip"].to_numpy()
    )
    relative_starts = sizes_to_offsets(doc_tokens)[:-1] - slice_starts[slice_indices]
    in_slice = (relative_starts < counts[slice_indices]) & (
        relative_starts + doc_tokens > 0
    )
    docs = {
        "doc_id": slices["doc_ids"].flatten(),
        "source": slices["source"].take(slice_indices),
        "start": np.maximum(-relative_starts, 0),
        "doc_tokens": doc_tokens,
    }
    return (sizes_to_offsets(counts)[slice_indices] + np.maximum(relative_starts, 0))[
        in_slice
    ], pa.record_batch(docs).filter(in_slice)

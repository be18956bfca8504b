"""Partial aggregates (tallies): keys, scattered_id, n_trips and a ``speeds``/``counts`` histogram.

Distinct trip counts are additive because each trip id is normally matched in a single task. An id
split across tasks gets separate tallies, tagged with ``scattered_id``, so it is counted only once.

Grouping a line by an extra key, such as hour, produces many small tallies. A *bundle* stores them
in one row: the extra keys become lists, and packed values are concatenated and sized by ``n_bins``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tripgrid.kernels import packing, proximity, ragged
from tripgrid.kernels.histograms import Histograms

# Each packed byte of speeds needs about 100 bytes of memory while its bin is being merged.
_BYTES_PER_BATCH = 2**17


def aggregate_matches(
    legs: pa.Table,
    leg_keys: Sequence[str],
    lines: pa.Table,
    line_keys: Sequence[str],
    radius: float,
) -> pa.Table:
    """Aggregate segments within ``radius`` of each line. Dense areas yield several rows per key."""
    group_keys = (*leg_keys, "scattered_id")
    legs = legs.sort_by([(name, "ascending") for name in (*group_keys, "trip_id")])
    segments = proximity.Segments.of(legs)
    leg_groups = ragged.group_ids(legs, group_keys)[0]
    trip_codes = ragged.factorize(legs["trip_id"])
    speed_tenths = np.rint(packing.unpack_floats(legs["speeds"])[1] * 10)
    bin_values, bin_idx = np.unique(
        np.nan_to_num(speed_tenths).astype(np.int64), return_inverse=True
    )

    def aggregate_block(line_idx: np.ndarray, segment_idx: np.ndarray) -> pa.Table:
        leg_idx = segments.leg[segment_idx]
        starts = ragged.run_starts(line_idx, leg_groups[leg_idx])
        group_idx = np.repeat(
            np.arange(len(starts)), ragged.run_lengths(starts, len(leg_idx))
        )
        trip_starts = ragged.run_starts(group_idx, trip_codes[leg_idx])
        n_trips = np.bincount(
            group_idx[trip_starts[trip_codes[leg_idx[trip_starts]] >= 0]],
            minlength=len(starts),
        )

        has_speed = np.isfinite(speed_tenths)[segment_idx]
        histograms = Histograms.count(
            len(starts),
            group_idx[has_speed],
            bin_values,
            bin_idx[segment_idx[has_speed]],
        )
        speeds, counts = histograms.to_arrow()
        return pa.table(
            {
                **{name: lines[name].take(line_idx[starts]) for name in line_keys},
                **{name: legs[name].take(leg_idx[starts]) for name in group_keys},
                "n_trips": n_trips,
                "speeds": speeds,
                "counts": counts,
            }
        )

    # Only trip ids counted entirely in this task have to stay within a single block.
    is_local_trip = (trip_codes >= 0) & ragged.to_numpy(legs["scattered_id"].is_null())
    block_key = np.where(is_local_trip, trip_codes, -1 - np.arange(len(legs)))[
        segments.leg
    ]
    blocks = proximity.within_in_blocks(
        segments.edges, block_key, lines, line_keys, radius
    )
    return pa.concat_tables(aggregate_block(*block) for block in blocks)


def bundle_tallies(
    rows: pa.Table, line_keys: Sequence[str], list_keys: Sequence[str]
) -> pa.Table:
    """Pack consecutive tallies with the same line keys and ``scattered_id`` into one row."""
    starts = _key_run_starts(rows, [*line_keys, "scattered_id"])
    sizes = ragged.run_lengths(starts, len(rows))
    n_bins, speeds = packing.concat_packed_lists(rows["speeds"], starts)
    return pa.table(
        {
            **{name: rows[name].take(starts) for name in line_keys},
            **{
                name: ragged.to_lists(sizes, rows[name].combine_chunks())
                for name in list_keys
            },
            "scattered_id": rows["scattered_id"].take(starts),
            "n_trips": packing.pack_integers(sizes, ragged.to_numpy(rows["n_trips"])),
            "speeds": speeds,
            "counts": packing.concat_packed_lists(rows["counts"], starts)[1],
            "n_bins": packing.pack_integers(sizes, n_bins),
        }
    )


def add_up(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    list_keys: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Merge tallies sorted by key and ``scattered_id``, buffering only the last key across batches.

    If ``list_keys`` is given, the input rows are bundles and the output is also grouped by them.
    """

    def clear_scattered_id(merged: pa.RecordBatch) -> pa.RecordBatch:
        null_ids = pa.nulls(len(merged), merged["scattered_id"].type)
        return merged.set_column(len(keys) + len(list_keys), "scattered_id", null_ids)

    pending = []
    for batch in batches:
        for chunk in ragged.slice_by_size(
            ragged.byte_sizes(batch["speeds"]), _BYTES_PER_BATCH
        ):
            incoming = (
                _unbundle(batch[chunk], keys, list_keys) if list_keys else batch[chunk]
            )
            rows = pa.concat_batches([*pending, incoming])
            if list_keys:
                # The sort is stable, so rows with the same scattered_id stay adjacent.
                key_idx = ragged.explode_indices(
                    ragged.run_lengths(_key_run_starts(rows, keys), len(rows))
                )[0]
                rows = rows.take(
                    np.lexsort(
                        [*(ragged.factorize(rows[name]) for name in list_keys), key_idx]
                    )
                )
            merged = _merge_runs(rows, [*keys, *list_keys])
            last_key_start = _key_run_starts(merged, keys)[-1]
            pending = [merged[last_key_start:]]
            yield clear_scattered_id(merged[:last_key_start])
    yield from map(clear_scattered_id, pending)


def get_speed_histograms(batch: pa.RecordBatch) -> Histograms:
    """Decode the speed histograms from a batch of tallies."""
    return Histograms.from_arrow(batch["speeds"], batch["counts"])


def _unbundle(
    batch: pa.RecordBatch, keys: Sequence[str], list_keys: Sequence[str]
) -> pa.RecordBatch:
    sizes, n_bins = packing.unpack_integers(batch["n_bins"])
    bundle_idx = ragged.explode_indices(sizes)[0]
    return pa.record_batch(
        {
            **{name: batch[name].take(bundle_idx) for name in keys},
            **{name: batch[name].flatten() for name in list_keys},
            "scattered_id": batch["scattered_id"].take(bundle_idx),
            "n_trips": packing.unpack_integers(batch["n_trips"])[1],
            **{
                name: packing.split_packed_lists(n_bins, batch[name])
                for name in ("speeds", "counts")
            },
        }
    )


def _key_run_starts(rows: pa.RecordBatch | pa.Table, keys: Sequence[str]) -> np.ndarray:
    return ragged.run_starts(*(ragged.factorize(rows[name]) for name in keys))


def _merge_runs(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    starts = _key_run_starts(batch, keys)
    sizes = ragged.run_lengths(starts, len(batch))
    group_idx = np.repeat(np.arange(len(starts)), sizes)
    scattered_codes = ragged.factorize(batch["scattered_id"])
    should_count = scattered_codes < 0
    should_count[ragged.run_starts(group_idx, scattered_codes)] = True
    key_rows = batch.select([*keys, "scattered_id"]).take(starts + sizes - 1)
    n_trips = np.add.reduceat(ragged.to_numpy(batch["n_trips"]) * should_count, starts)
    histograms = get_speed_histograms(batch).add_up(len(starts), group_idx)
    return pa.record_batch(
        [*key_rows.columns, n_trips, *histograms.to_arrow()], schema=batch.schema
    )

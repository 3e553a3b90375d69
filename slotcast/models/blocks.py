"""Feature binning: compute bin edges per training set and pack the rows into binned blocks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, BinaryType

from slotcast.frames import aggregate, cogroup, select
from slotcast.functions.measures import round_to_significant_bits
from slotcast.settings import TARGETS, Keys
from slotcast.sources.schemas import DOUBLE, INT, schema

# Approximate number of rows that a task counts or bins at a time: 25 MB of features.
COUNTED_ROWS = 100_000
# Number of partial value counts merged per step, and number of features per output batch.
_VALUE_COUNTS_BATCH_SIZE = 64

_BLOCK_SCHEMA = (
    "set_no long, block int, first_bins array<long>, "
    "bins binary, labels binary, row_hash binary, held_out binary"
)
# Per-row fields stored in a block alongside the binned features.
_UNBINNED_DTYPES = {target.column: float for target in TARGETS} | {
    "row_hash": np.int64,
    "held_out": bool,
}

# Each value-count row takes many kilobytes, and there is one per feature and chunk of rows.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
# A block is one multi-megabyte row, but Parquet, the cache and Arrow batch thousands by default.
BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": 6, "parquet.enable.dictionary": False}
BLOCK_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.batchSize": 1,
    **SMALL_BATCH_CONF,
}


class Block(NamedTuple):
    """Rows of one training set, with ``bins`` indexed by feature and row, ``labels`` by target name."""

    first_bins: np.ndarray
    bins: np.ndarray
    labels: dict[str, np.ndarray]
    row_hash: np.ndarray
    held_out: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Block":
        """Deserialize a block from a row of ``binned_blocks`` output."""
        row_hash = np.frombuffer(row["row_hash"].as_buffer(), np.uint64)
        labels = np.frombuffer(row["labels"].as_buffer()).reshape(-1, len(row_hash))
        first_bins = row["first_bins"].values.to_numpy()
        bins = np.frombuffer(row["bins"].as_buffer(), _bin_dtype(first_bins))
        return cls(
            first_bins,
            bins.reshape(-1, len(row_hash)) + first_bins[:-1, None].astype(np.uint16),
            {target.name: values for target, values in zip(TARGETS, labels)},
            row_hash,
            np.frombuffer(row["held_out"].as_buffer(), bool),
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Iterate over the rows of record batches without copying their values."""
    return (row for batch in batches for row in batch.to_struct_array())


def fit_bin_edges(
    rows: DataFrame, keys: Keys, features: Sequence[str], max_bins: int, value_bits: int
) -> DataFrame:
    """Return ``cuts`` per training set: equal-frequency bin edges for each feature it has.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Values are rounded
    to ``value_bits`` significant bits to bound their cardinality, then counted exactly. Unlike a
    sampling sketch, this makes the edges, and therefore the model, independent of row order.
    Tasks pre-aggregate their rows, so only serialized counts are shuffled, by set and feature.
    """
    set_key_expr = f"to_json(struct({', '.join(keys)}))"
    rounded = (
        round_to_significant_bits(f"double({feature})", value_bits)
        for feature in features
    )
    values = select(rows, *keys, _values=_pack_as_array(rounded))
    key_schema = schema(select(rows, *keys).schema, index=INT)
    count_values = partial(
        _map_in_chunks, partial(_count_values, keys=list(keys)), rows=COUNTED_ROWS
    )
    value_counts = values.mapInArrow(
        count_values, schema(key_schema, tally=BinaryType())
    )

    partitioned = select(value_counts, "*", _set=set_key_expr).repartition(
        "_set", "index"
    )
    compute_edges = partial(_value_counts_to_bin_edges, max_bins=max_bins)
    sorted_counts = partitioned.sortWithinPartitions("_set", "index")
    feature_edges = sorted_counts.mapInArrow(
        compute_edges, schema(key_schema, cuts=ArrayType(DOUBLE))
    )
    return aggregate(
        feature_edges, keys, cuts="sort_array(collect_list(struct(index, cuts))).cuts"
    )


def binned_blocks(
    rows: DataFrame, sets: DataFrame | Sequence[Row], keys: Keys
) -> DataFrame:
    """Return one row per training set and ``block``, with the block's rows packed as arrays.

    ``rows`` must have a ``block`` column, and ``sets`` must have one row per block with its
    ``set_no``, ``features`` and ``cuts``. A few large sets can instead be passed as a list if
    ``rows`` has a ``set_no`` column. Binning then runs map-side, so only binned data is shuffled.
    """
    if not isinstance(sets, DataFrame):
        return _bin_rows_by_block(rows, sets)
    block_metadata = select(sets, *keys, "block", "set_no", "features", "cuts")
    return cogroup(rows, block_metadata, [*keys, "block"]).applyInArrow(
        _bin_block, _BLOCK_SCHEMA
    )


def _bin_rows_by_block(rows: DataFrame, sets: Sequence[Row]) -> DataFrame:
    features = sorted({name for training_set in sets for name in training_set.features})
    values = select(
        rows, "set_no", "block", *_UNBINNED_DTYPES, _values=_pack_as_array(features)
    )
    bin_partition = partial(
        _map_in_chunks,
        partial(_bin_rows, sets=sets, features=features),
        rows=COUNTED_ROWS,
    )
    parts = values.mapInArrow(bin_partition, "set_no long, block int, records binary")
    first_bins = {
        training_set.set_no: _compute_bin_offsets(training_set.cuts)
        for training_set in sets
    }
    by_block = parts.groupBy("block")
    return by_block.applyInArrow(
        lambda block_parts: _merge_block_parts(block_parts, first_bins), _BLOCK_SCHEMA
    )


def _map_in_chunks(
    work: Callable[[pa.Table], Iterable], batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to chunks of about ``rows`` rows, buffering one chunk at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield from work(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from work(pa.Table.from_batches(buffer))


def _pack_as_array(exprs: Iterable[str]) -> str:
    """Build a SQL expression that packs the values into one array of doubles.

    Spark checks the size of every column in a batch after each row, so one column transfers faster.
    """
    return f"array({', '.join(f'double({expr})' for expr in exprs)})"


def _map_features(
    arrays: pa.ChunkedArray, func: Callable = np.asarray
) -> Iterator[np.ndarray]:
    """Apply ``func`` to the values of a ``_pack_as_array`` column, returning one array per feature."""
    chunks = filter(len, arrays.chunks)
    parts = (
        np.asarray(func(chunk.flatten())).reshape(len(chunk), -1).T for chunk in chunks
    )
    return map(np.concatenate, zip(*parts))


def _count_values(table: pa.Table, keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield a ``tally`` per set and feature: the distinct values followed by their counts."""
    indexed = table.select(keys).append_column("_row", [np.arange(len(table))])
    sets = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    rows_by_set = [row_list.values.to_numpy() for row_list in sets["_row_list"]]
    key_columns = {key: sets[key].combine_chunks() for key in keys}
    columns = (
        _map_features(table["_values"], func)
        for func in (np.asarray, pa.Array.is_valid)
    )
    for index, (values, is_valid) in enumerate(zip(*columns)):
        if not is_valid.any():
            continue
        valid_rows_by_set = (
            rows_by_set
            if is_valid.all()
            else [rows[is_valid[rows]] for rows in rows_by_set]
        )
        value_counts = [
            _serialize_value_counts(values.take(rows)) if len(rows) else None
            for rows in valid_rows_by_set
        ]
        feature_indices = np.full(len(sets), index, np.int32)
        batch = pa.record_batch(
            {**key_columns, "index": feature_indices, "tally": value_counts}
        )
        yield batch.filter(batch["tally"].is_valid())


def _serialize_value_counts(values: np.ndarray) -> bytes:
    values.sort()
    bounds = np.concatenate([[True], values[1:] != values[:-1], [True]]).nonzero()[0]
    return np.concatenate(
        [values.take(bounds[:-1]), bounds[1:] - bounds[:-1]]
    ).tobytes()


def _value_counts_to_bin_edges(
    batches: Iterable[pa.RecordBatch], max_bins: int
) -> Iterator[pa.RecordBatch]:
    """Merge value counts into ``cuts``. The rows for each set and feature must be contiguous."""

    def iter_value_counts() -> Iterator[tuple]:
        for batch in batches:
            key_columns = batch.drop_columns(["_set", "tally"])
            columns = (np.asarray(batch[name]) for name in ("_set", "index", "tally"))
            for row, (set_key, index, serialized) in enumerate(zip(*columns)):
                yield (set_key, index), key_columns.slice(row, 1), np.frombuffer(
                    serialized
                ).reshape(2, -1)

    def iter_feature_edges() -> Iterator[tuple]:
        for _, group in groupby(iter_value_counts(), itemgetter(0)):
            values = counts = np.zeros(0)
            for chunk in batched(group, _VALUE_COUNTS_BATCH_SIZE):
                _, key_rows, partial_counts = zip(*chunk)
                all_values, all_counts = np.concatenate(
                    [[values, counts], *partial_counts], axis=1
                )
                values, inverse = np.unique(all_values, return_inverse=True)
                counts = np.bincount(inverse, all_counts)
            # Copy the key row: a slice would keep its whole batch in memory until the edges are emitted.
            yield key_rows[0].take([0]), _compute_bin_edges(
                values, counts.astype(np.int64), max_bins
            )

    for chunk in batched(iter_feature_edges(), _VALUE_COUNTS_BATCH_SIZE):
        key_rows, cuts = zip(*chunk)
        key_table = pa.Table.from_batches(key_rows).combine_chunks()
        yield from key_table.append_column("cuts", pa.array(cuts)).to_batches()


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between the last value of each bin and the first value of the next."""
    with np.errstate(over="ignore", invalid="ignore"):
        midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = counts.cumsum()
    is_bin_end = (
        cum_counts * max_bins // cum_counts[-1]
        > (cum_counts - counts) * max_bins // cum_counts[-1]
    )
    return midpoints[is_bin_end[:-1]]


def _bin_dtype(first_bins: np.ndarray) -> np.dtype:
    """Return the smallest dtype for bin indices, stored per feature so that 256 bins fit in a byte."""
    return np.min_scalar_type(np.diff(first_bins).max() - 1)


def _to_binned_records(
    columns: Iterable[tuple[str, np.ndarray]],
    features: list[str],
    cuts: Sequence,
    rest: pa.Table,
) -> np.ndarray:
    """Build one record per row from the binned ``features`` and the unbinned columns of ``rest``."""
    records = np.empty(len(rest), _record_dtype(_compute_bin_offsets(cuts)))
    for name, values in columns:
        if name in features:
            feature_index = features.index(name)
            records["bins"][:, feature_index] = np.searchsorted(
                cuts[feature_index], values
            )
    for name in _UNBINNED_DTYPES:
        records[name] = np.asarray(rest[name])
    return records


def _compute_bin_offsets(cuts: Sequence) -> np.ndarray:
    return np.cumsum([0, *(len(edges) + 1 for edges in cuts)])


def _record_dtype(first_bins: np.ndarray) -> np.dtype:
    return np.dtype(
        [
            ("bins", _bin_dtype(first_bins), (len(first_bins) - 1,)),
            *_UNBINNED_DTYPES.items(),
        ]
    )


def _records_to_block(
    records: np.ndarray, first_bins: np.ndarray, owner: pa.Table
) -> pa.Table:
    records = records.take(records["row_hash"].argsort(stable=True))
    arrays = {
        "bins": records["bins"].T,
        "labels": np.array([records[target.column] for target in TARGETS]),
        "row_hash": records["row_hash"],
        "held_out": records["held_out"],
    }
    metadata = {
        "set_no": owner["set_no"],
        "block": owner["block"],
        "first_bins": [first_bins],
    }
    packed = {
        name: [np.ascontiguousarray(array).tobytes()] for name, array in arrays.items()
    }
    return pa.table(metadata | packed)


def _bin_block(rows: pa.Table, sets: pa.Table) -> pa.Table:
    if not len(rows) or not len(sets):
        return pa.table({})
    edge_lists = sets["cuts"][0].values
    features = sets["features"][0].as_py()
    thresholds = edge_lists.values.to_numpy()
    offsets = edge_lists.offsets.to_numpy()
    cuts = [thresholds[start:end] for start, end in pairwise(offsets)]
    records = _to_binned_records(
        ((name, rows[name].to_numpy()) for name in features), features, cuts, rows
    )
    return _records_to_block(records, _compute_bin_offsets(cuts), sets)


def _bin_rows(
    table: pa.Table, sets: Sequence[Row], features: list[str]
) -> Iterator[pa.RecordBatch]:
    """Bin the table's rows and yield one row of serialized ``records`` per block present."""
    for training_set in sets:
        in_set = table["set_no"].to_numpy() == training_set.set_no
        if not in_set.any():
            continue
        rows = table if in_set.all() else table.filter(in_set)
        columns = zip(features, _map_features(rows["_values"]))
        records = _to_binned_records(
            columns, training_set.features, training_set.cuts, rows
        )
        block_nos = rows["block"].to_numpy()
        blocks, sizes = np.unique(block_nos, return_counts=True)
        serialized = records.take(block_nos.argsort()).tobytes()
        bounds = pairwise([0, *(sizes.cumsum() * records.itemsize).tolist()])
        packed = [serialized[start:end] for start, end in bounds]
        set_nos = np.full(len(blocks), training_set.set_no)
        yield pa.record_batch({"set_no": set_nos, "block": blocks, "records": packed})


def _merge_block_parts(
    parts: pa.Table, first_bins: Mapping[int, np.ndarray]
) -> pa.Table:
    bin_offsets = first_bins[parts["set_no"][0].as_py()]
    records = np.frombuffer(
        b"".join(parts["records"].to_numpy()), _record_dtype(bin_offsets)
    )
    return _records_to_block(records, bin_offsets, parts.slice(0, 1))

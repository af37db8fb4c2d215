"""Block-partitioned message passing for graph algorithms with a few numbers of state per page.

Pages are hash-partitioned into blocks of bounded size, and links are shuffled once, to their source
blocks. Each pair of blocks then shares a routing table, so a superstep shuffles only arrays of
pre-aggregated values, without ids or zeros. Spark's ALS uses the same layout. The number of links
in a block does not grow with a page's in-degree or out-degree.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageweave.graph.messages import IterationCheckpointer
from pageweave.sources.scratch import ScratchTable, write_scratch

MIN_LINKS_PER_BLOCK = 40_000
# Bound task memory by capping both the link count and the link count times the values per link.
MAX_LINKS_PER_BLOCK = 8_000_000
MAX_VALUES_PER_BLOCK = 32_000_000
STEPS_PER_CHECKPOINT = 8
# Message directions: source to target, target to source, or both.
ALONG = (True,)
AGAINST = (False,)
BOTH = (True, False)

_BATCHES_PER_MESSAGE = 50
_ROWS_PER_BATCH = 100_000
# Block record types. If two values share a name, the later type takes precedence.
_FIXED, _SAVED, _CARRIED, _MAIL = range(4)

Arrays = dict[str, np.ndarray]
PackedArray = tuple[np.ndarray, np.ndarray]


def pack_sparse(values: np.ndarray) -> PackedArray:
    """Encode an array as a bitmask of its nonzero positions and the nonzero values."""
    nonzero = values != 0
    return np.packbits(nonzero), values[nonzero]


def unpack_sparse(packed: PackedArray, out: np.ndarray) -> np.ndarray:
    """Decode a packed array into the zero-filled array `out` and return it."""
    out[np.unpackbits(packed[0], count=len(out)).view(bool)] = packed[1]
    return out


def _scatter_reduce(
    totals, dst_idx, values, src_idx, weights, combine: np.ufunc
) -> None:
    """For each link, reduce the weighted value at `src_idx` into `totals` at `dst_idx`."""
    nonzero = values != 0
    if 3 * np.count_nonzero(nonzero) < len(values):
        active = np.flatnonzero(nonzero.take(src_idx))
        src_idx = src_idx[active]
        dst_idx = dst_idx[active]
        weights = None if weights is None else weights[active]
    gathered = values.take(src_idx)
    combine.at(totals, dst_idx, gathered if weights is None else gathered * weights)


class Block(dict):
    """The state of one block within a task: named values, mostly arrays aligned with `page`.

    Links are grouped into `sides`: those partitioned by source and, if there are hubs, those
    partitioned by target. For each link, `near` indexes the local endpoint in this block and `far`
    indexes the remote endpoint in a page list that the `cuts` offsets split by block. `slots` is
    the routing table: for each block, the local indices of the pages on that block's list.
    """

    def __init__(self, block_id: int, n_blocks: int, records: list[tuple]) -> None:
        self.number, self.n_blocks = block_id, n_blocks
        self.outbox, self._mail = [], defaultdict(list)
        for record_type, key, value in sorted(records, key=lambda record: record[0]):
            if record_type == _MAIL:
                self._mail[key].append(value)
            elif record_type == _SAVED:
                length = int.from_bytes(value[:8], "big")
                self.update(pickle.loads(pa.decompress(value[8:], length, "zstd")))
            else:
                self[key] = value

    def zeros(self, dtype: type | np.dtype = float) -> np.ndarray:
        """Return a zero-filled array with one entry per page."""
        return np.zeros(len(self["page"]), dtype)

    def subjects(self) -> set[Hashable]:
        """Return the keys that have pending messages."""
        return set(self._mail)

    def _post(self, key: Hashable, channel: tuple, parts: Iterable[np.ndarray]) -> None:
        for receiver, part in enumerate(parts):
            if part.any():
                self.outbox.append(
                    (receiver, (_MAIL, key, (channel, self.number, pack_sparse(part))))
                )

    def _take(self, key: Hashable) -> list[tuple]:
        """Pop the messages for `key` in a deterministic order, so task retries give the same sums."""
        return sorted(self._mail.pop(key, []), key=lambda message: message[:2])

    def _far_values(self, messages: list[tuple], side_idx: int, dtype) -> np.ndarray:
        offsets = self["sides"][side_idx]["cuts"]
        values = np.zeros(offsets[-1], dtype)
        for channel, sender, packed in messages:
            if channel == (side_idx, "shown"):
                unpack_sparse(packed, values[offsets[sender] : offsets[sender + 1]])
        return values

    def send(
        self, key: Hashable, values: np.ndarray, directions=ALONG, combine=np.add
    ) -> None:
        """Send each page's value over its links. Zero means no message and is not sent."""
        for side_idx, side in enumerate(self["sides"] if values.any() else []):
            if (not side_idx) in directions:
                totals = np.zeros(side["cuts"][-1], values.dtype)
                weights = side["weights"]
                _scatter_reduce(
                    totals, side["far"], values, side["near"], weights, combine
                )
                self._post(
                    key, (side_idx, "combined"), np.split(totals, side["cuts"][1:-1])
                )
            if bool(side_idx) in directions:
                self._post(key, (side_idx, "shown"), map(values.take, side["slots"]))

    def receive(self, key: Hashable, dtype: type = float, combine=np.add) -> np.ndarray:
        """Aggregate the messages sent to each page under `key` in the last superstep."""
        totals = self.zeros(dtype)
        messages = self._take(key)
        for (side_idx, message_type), sender, (bitmask, values) in messages:
            if message_type == "combined":
                slots = self["sides"][side_idx]["slots"][sender]
                indices = slots[np.unpackbits(bitmask, count=len(slots)).view(bool)]
                totals[indices] = combine(totals.take(indices), values)
        for side_idx, side in enumerate(self["sides"]):
            if any(channel == (side_idx, "shown") for channel, _, _ in messages):
                values = self._far_values(messages, side_idx, dtype)
                _scatter_reduce(
                    totals, side["near"], values, side["far"], side["weights"], combine
                )
        return totals

    def show(self, key: Hashable, values: np.ndarray) -> None:
        """Replicate each page's value to the blocks that store its links, for use by `ends`."""
        for side_idx, side in enumerate(self["sides"]):
            self._post(key, (side_idx, "shown"), map(values.take, side["slots"]))

    def ends(self, key: Hashable, values: np.ndarray) -> list[np.ndarray]:
        """Return the source and target `values` of this block's links, as replicated by `show`."""
        messages, endpoints = self._take(key), []
        for side_idx, side in enumerate(self["sides"]):
            local = values.take(side["near"])
            remote = self._far_values(messages, side_idx, values.dtype).take(
                side["far"]
            )
            endpoints.append((remote, local) if side_idx else (local, remote))
        return [np.concatenate(endpoint) for endpoint in zip(*endpoints)]

    def sum_where_held(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-link `values` (1 by default), grouped by each link's local endpoint."""
        local_idx = np.concatenate([side["near"] for side in self["sides"]])
        return np.bincount(local_idx, values, len(self["page"]))

    def announce(self, key: Hashable, partial_sum: Any) -> None:
        """Broadcast this block's `partial_sum` to all blocks, for use by `total`."""
        message = _MAIL, key, ((), self.number, partial_sum)
        self.outbox += [(receiver, message) for receiver in range(self.n_blocks)]

    def total(self, key: Hashable) -> Any:
        """Add up the partial sums broadcast with `announce` in the last superstep."""
        return sum(partial_sum for _, _, partial_sum in self._take(key))


BlockAction = Callable[[Block], None]


def _get_block_ids(pages: np.ndarray, n_blocks: int) -> np.ndarray:
    hashes = pages.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes % np.uint64(n_blocks)).astype(np.min_scalar_type(n_blocks))


def _order_by_block(pages: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `pages` by block, and the offsets of the block boundaries."""
    block_ids = _get_block_ids(pages, n_blocks)
    order = np.argsort(block_ids, kind="stable")
    return order, np.searchsorted(block_ids[order], np.arange(n_blocks + 1))


def _to_block_messages(df: DataFrame, key: Hashable, n_blocks: int) -> RDD:
    """Convert a DataFrame without nulls into block messages, routed by its first column."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MESSAGE)):
            columns = [
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            ]
            order, offsets = _order_by_block(columns[0], n_blocks)
            nonempty = np.flatnonzero(np.diff(offsets))
            parts = (
                [column[order[offsets[n] : offsets[n + 1]]] for column in columns]
                for n in nonempty
            )
            data = pa.array(map(pickle.dumps, parts), pa.binary())
            yield pa.record_batch({"block": nonempty, "data": data})

    serialized = df.mapInArrow(split_by_block, "block bigint, data binary").rdd
    return serialized.map(
        lambda row: (row.block, (_MAIL, key, ((), 0, pickle.loads(row.data))))
    )


def _read_block_columns(block: Block, key: Hashable, names: Sequence[str]) -> Arrays:
    """Return this block's rows of a DataFrame sent by `_to_block_messages`, as column arrays."""
    parts = [columns for _, _, columns in block._take(key)]
    empty = [np.zeros(0, np.int64)] * len(names)
    return dict(zip(names, map(np.concatenate, zip(*parts)) if parts else empty))


def _blocks(records: Iterable[tuple], n_blocks: int) -> Iterator[Block]:
    records_by_block = defaultdict(list)
    for block_id, record in records:
        records_by_block[block_id].append(record)
    for block_id in list(records_by_block):
        yield Block(block_id, n_blocks, records_by_block.pop(block_id))


def _build_link_indices(
    records, n_blocks: int, n_sides: int, page_columns, link_columns
) -> Iterator:
    """Map link endpoints to array indices and send each remote endpoint's id to its own block."""
    for block in _blocks(records, n_blocks):
        pages = _read_block_columns(block, "pages", page_columns)
        page_order = np.argsort(pages["page"])
        static_state = {name: values[page_order] for name, values in pages.items()} | {
            "sides": []
        }
        for side_idx in range(n_sides):
            links = _read_block_columns(block, side_idx, link_columns)
            remote_ids, remote_idx = np.unique(links.pop("dst"), return_inverse=True)
            order, offsets = _order_by_block(remote_ids, n_blocks)
            remote_idx = np.argsort(order).astype(np.int32)[remote_idx]
            local_idx = np.searchsorted(static_state["page"], links.pop("src")).astype(
                np.int32
            )
            side = {
                "near": local_idx,
                "far": remote_idx,
                "weights": links.get("weight"),
                "cuts": offsets,
            }
            static_state["sides"].append(side)
            for receiver, ids in enumerate(np.split(remote_ids[order], offsets[1:-1])):
                yield receiver, (_MAIL, side_idx, ((), block.number, ids))
        yield from ((block.number, (_FIXED, *item)) for item in static_state.items())


def _build_routing_tables(records: Iterable[tuple], n_blocks: int) -> Iterator[tuple]:
    for block in _blocks(records, n_blocks):
        for side_idx, side in enumerate(block.get("sides", [])):
            side["slots"] = [np.zeros(0, np.int32)] * n_blocks
            for _, sender, ids in block._take(side_idx):
                side["slots"][sender] = np.searchsorted(block["page"], ids).astype(
                    np.int32
                )
        yield from ((block.number, (_FIXED, *item)) for item in block.items())


class BlockPipeline:
    """A lazy chain of actions on all blocks, executed and cleared by a checkpoint or table write.

    An action can read the page columns, the latest checkpoint, the values carried over by the last
    superstep, and any values set since that superstep.
    """

    def __init__(
        self, pages: DataFrame, sides: Sequence[DataFrame], n_blocks: int
    ) -> None:
        self._spark = pages.sparkSession
        self._n_blocks = n_blocks
        self._progress = IterationCheckpointer()
        self._saved = []
        self._inbox = []
        self._actions = []
        link_rdds = [
            _to_block_messages(side, side_idx, n_blocks)
            for side_idx, side in enumerate(sides)
        ]
        partitioned = self._route(
            reduce(RDD.union, link_rdds, _to_block_messages(pages, "pages", n_blocks))
        )
        layout = n_blocks, len(sides), pages.columns, sides[0].columns
        indexed = self._route(
            partitioned.mapPartitions(lambda rows: _build_link_indices(rows, *layout))
        )
        self._fixed = self._route(
            indexed.mapPartitions(partial(_build_routing_tables, n_blocks=n_blocks))
        )
        self._fixed.persist(StorageLevel.MEMORY_AND_DISK)

    def _route(self, records: RDD) -> RDD:
        """Partition records by block id. A union of co-partitioned RDDs needs no extra shuffle."""
        return records.partitionBy(self._n_blocks, int)

    def _each(self, output_fn: Callable[[Block], Iterable]) -> RDD:
        actions, n_blocks = self._actions, self._n_blocks

        def process_partition(records: Iterable[tuple]) -> Iterator:
            for block in filter(None, _blocks(records, n_blocks)):
                for action in actions:
                    action(block)
                yield from output_fn(block)

        records = reduce(RDD.union, self._saved + self._inbox, self._fixed)
        self._actions, self._inbox = [], []
        return self._route(records).mapPartitions(process_partition)

    def then(self, action: BlockAction) -> None:
        """Queue `action` to run on every block."""
        self._actions.append(action)

    def step(
        self, send_fn: BlockAction, receive_fn: BlockAction, *carried_names: str
    ) -> None:
        """Add a superstep: run `send_fn`, shuffle the messages once, then run `receive_fn`."""

        def get_outgoing_records(block: Block) -> list[tuple]:
            carried = [
                (block.number, (_CARRIED, name, block[name])) for name in carried_names
            ]
            return block.outbox + carried

        self.then(send_fn)
        self._inbox = [self._route(self._each(get_outgoing_records))]
        self.then(receive_fn)

    def load(self, df: DataFrame) -> None:
        """Load the numeric columns of a DataFrame with one row per `page`; missing pages get zeros."""
        df = df.select("page", *df.drop("page").columns)
        names = tuple(df.columns)
        dtypes = [
            arrow_type.to_pandas_dtype()
            for arrow_type in to_arrow_schema(df.schema).types
        ]

        def load_columns(block: Block) -> None:
            rows = _read_block_columns(block, names, names)
            pages = block["page"]
            indices = np.searchsorted(pages, rows["page"]) % len(pages)
            matched = pages[indices] == rows["page"]
            for name, dtype in zip(names[1:], dtypes[1:]):
                block[name] = block.zeros(dtype)
                block[name][indices[matched]] = rows[name][matched]

        self._inbox.append(self._route(_to_block_messages(df, names, self._n_blocks)))
        self.then(load_columns)

    def save(self, *names: str, report: Callable[[Block], Any] | None = None) -> list:
        """Checkpoint the named values to shared storage and collect each block's small `report`."""

        def encode(block: Block) -> list[tuple]:
            pickled = pickle.dumps({name: block[name] for name in names})
            data = len(pickled).to_bytes(8, "big") + pa.compress(
                pickled, "zstd", asbytes=True
            )
            return [(block.number, data, pickle.dumps(report and report(block)))]

        def to_record(row: tuple) -> tuple:
            return row[0], (_SAVED, None, row[1])

        rows = self._each(encode)
        state_df = self._spark.createDataFrame(
            rows, "block int, data binary, report binary"
        )
        checkpoint_df = self._progress.save(state_df).rows
        rows.cleanShuffleDependencies(blocking=True)
        self._saved = [self._route(checkpoint_df.drop("report").rdd.map(to_record))]
        reports = sorted(checkpoint_df.drop("data").collect()) if report else []
        return [pickle.loads(data) for _, data in reports]

    def rows(
        self, get_columns: Callable[[Block], list], schema: str, **metrics: Column
    ) -> ScratchTable:
        """Write each block's arrays from `get_columns` to a scratch table with the DDL `schema`."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def encode(block: Block) -> Iterator[tuple]:
            arrays = get_columns(block)
            for start in range(0, len(arrays[0]), _ROWS_PER_BATCH):
                yield (
                    pickle.dumps(
                        [array[start : start + _ROWS_PER_BATCH] for array in arrays]
                    ),
                )

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"]:
                    yield pa.record_batch(
                        pickle.loads(data.as_py()), schema=arrow_schema
                    )

        rows = self._each(encode)
        df = self._spark.createDataFrame(rows, "data binary").mapInArrow(decode, schema)
        scratch_table = write_scratch(df, **metrics)
        rows.cleanShuffleDependencies(blocking=True)
        return scratch_table

    def table(self, columns_ddl: str, **metrics: Column) -> ScratchTable:
        """Write a scratch table with one row per `page` and the arrays named in `columns_ddl`."""
        schema = f"page bigint, {columns_ddl}"
        names = StructType.fromDDL(schema).names
        return self.rows(
            lambda block: [block[name] for name in names], schema, **metrics
        )

    def links(
        self, name: str, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> ScratchTable:
        """Write the links whose endpoint values of the integer array `name` satisfy `predicate`.

        The table has the columns `src`, `dst`, `src_<name>` and `dst_<name>`.
        """

        def replicate_values(block: Block) -> None:
            block.show("page", block["page"])
            block.show(name, block[name])

        def filter_links(block: Block) -> None:
            values = block.ends(name, block[name])
            mask = predicate(*values)
            columns = *block.ends("page", block["page"]), *values
            block["chosen"] = [column[mask].astype(np.int64) for column in columns]

        self.step(replicate_values, filter_links, name)
        schema = f"src bigint, dst bigint, src_{name} bigint, dst_{name} bigint"
        return self.rows(lambda block: block["chosen"], schema)

    def close(self) -> None:
        """Unpersist the blocks. Scratch tables already written remain available."""
        self._fixed.unpersist().cleanShuffleDependencies()


def _choose_block_count(size: int, width: int, cores: int) -> int:
    min_blocks = math.ceil(
        max(size / MAX_LINKS_PER_BLOCK, size * width / MAX_VALUES_PER_BLOCK)
    )
    if min_blocks > cores:
        return math.ceil(min_blocks / cores) * cores
    return max(2, min_blocks, min(cores, size // MIN_LINKS_PER_BLOCK))


@contextmanager
def in_blocks(
    links: DataFrame,
    pages: DataFrame,
    size: int,
    hubs: Sequence[int] = (),
    width: int = 1,
) -> Iterator[BlockPipeline]:
    """Yield a block pipeline over the distinct `pages`, which must include every link endpoint.

    `links` has about `size` rows, with `src`, `dst` and an optional `weight` that scales messages.
    A superstep sends up to `width` values per link. Links from `hubs`, the sources with a very high
    out-degree, are partitioned by target. All columns must be numeric and non-null.
    """
    extra_columns = links.drop("src", "dst").columns
    sides = [links.select("src", "dst", *extra_columns)]
    if hubs:
        from_hub = col("src").isin(list(hubs))
        sides = [
            sides[0].where(~from_hub),
            links.where(from_hub).select("dst", "src", *extra_columns),
        ]
    cores = links.sparkSession.sparkContext.defaultParallelism
    blocks = BlockPipeline(pages, sides, _choose_block_count(size, width, cores))
    try:
        yield blocks
    finally:
        blocks.close()


def count_neighbours(blocks: BlockPipeline, name: str) -> None:
    """Add a superstep that sets `name` to each page's degree, counting both link directions."""
    blocks.step(
        lambda block: block.send(name, block.zeros(np.int64) + 1, BOTH),
        lambda block: block.update({name: block.receive(name, np.int64)}),
    )

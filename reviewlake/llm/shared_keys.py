"""Finding the keys that several documents share, without one row per key.

Each task packs its keys into one binary value per key bucket, so a shuffle moves
about twelve bytes a key. A task sends a key once, however many of its documents
hold it, so a key in a third of all documents costs its bucket one entry a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.llm.workers import slices
from reviewlake.shipping import ship_by_value

# Keys a task holds before it packs and sends them.
KEYS_PER_FLUSH = 500_000
# Key buckets for each shuffle partition; a task holds one bucket at a time.
BUCKETS_PER_PARTITION = 4
_PACKED = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("refs", pa.binary())])


def _pack(keys: np.ndarray, refs: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, keys, refs): a row without keys answers refs already known to be shared,
    and a row without refs only tells other tasks that its keys are shared."""
    order = np.argsort(keys, kind="stable")
    keys, refs = keys[order], refs[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    several = ~first
    several[:-1] |= ~first[1:]
    rows = []
    if several.any():
        rows.append((int(keys[0] % np.uint64(buckets)), b"", refs[several].tobytes()))
    # Keys are spread evenly over the value range, so a bucket is a contiguous part of the sorted keys.
    edges = (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64)
    for told in (False, True):
        chosen = first & several if told else ~several
        some, its = keys[chosen], refs[chosen]
        cuts = [0, *np.searchsorted(some, edges), len(some)]
        rows += [(b, some[i:j].tobytes(), b"" if told else its[i:j].tobytes())
                 for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
    for at in range(0, len(rows), 256):
        part = rows[at:at + 256]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*part), _PACKED.types)],
                              schema=_PACKED)


def shared_refs(df: DataFrame, emit: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
                ref_type: np.dtype, finish: Callable[[np.ndarray], pa.Table], schema: str) -> DataFrame:
    """What `finish` makes of the references whose key occurs more than once in `df`.

    `emit` turns a batch of rows into 64-bit keys, spread evenly, and one
    reference (a numpy record of `ref_type`) for each. A reference says where the
    key occurred; `finish` gets the shared ones of one key bucket at a time, in
    parts, and returns rows of `schema`.
    """
    buckets = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(emit(part))
                size += len(held[-1][0])
                if size >= KEYS_PER_FLUSH:
                    keys, refs = map(np.concatenate, zip(*held))
                    held, size = [], 0
                    yield from _pack(keys, refs, buckets)
        if size:
            yield from _pack(*map(np.concatenate, zip(*held)), buckets)

    def meet(packed: pa.Table) -> pa.Table:
        keys, refs, told, done = [], [], [], []
        for k, r in zip(*(chain.from_iterable(chunk for chunk in packed[name].chunks) for name in ("keys", "refs"))):
            k, r = k.as_buffer(), r.as_buffer()  # no copies
            if not k.size:
                done.append(np.frombuffer(r, ref_type))
            elif not r.size:
                told.append(np.frombuffer(k, np.uint64))
            else:
                keys.append(np.frombuffer(k, np.uint64))
                refs.append(np.frombuffer(r, ref_type))
        if keys:
            ordered = np.concatenate(keys)
            order = np.argsort(ordered, kind="stable")
            ordered = ordered[order]
            shared = np.zeros(len(ordered), bool)
            same = ordered[1:] == ordered[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            if told:
                shared |= np.isin(ordered, np.concatenate(told))
            done.append(np.concatenate(refs)[order[shared]])
        return finish(np.concatenate(done) if done else np.zeros(0, ref_type))

    packed = df.mapInArrow(send, "bucket int, keys binary, refs binary")
    return packed.groupBy("bucket").applyInArrow(meet, schema)


ship_by_value(__name__)

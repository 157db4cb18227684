"""Running a text function over one column of a table, batch by batch."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

def kept_by_worker(run: str, make: Callable[[], object]) -> object:
    """What `make` returns, made once in a Python worker and used again by its later tasks of `run`.

    Functions travel by value, so a global of their own module does not outlive a task. Only the
    latest run's object is kept, which bounds the memory that it holds.
    """
    store = sys.modules.setdefault("landfall_worker_store", ModuleType("landfall_worker_store")).__dict__
    if store.get("run") != run:
        store.clear()  # before the new object is made, so that there are never two
        store.update(kept=make(), run=run)
    return store["kept"]


def free_name(columns: Sequence[str], name: str) -> str:
    """`name`, with underscores added until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def ids_by_string(texts: list[str], ids_of: Callable[[list[str]], list[bytes]], type: str) -> list[np.ndarray]:
    """The ids of each text: those of its strings between ASCII white space, one after another.

    `ids_of` gets each different string once (the empty one may be among them) and returns its ids as
    bytes; they are then put in all places of the string at once.
    """
    strings = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    codes = strings.flatten().dictionary_encode()
    ids = ids_of(codes.dictionary.to_pylist())
    flat, codes = np.frombuffer(b"".join(ids), type), codes.indices.to_numpy()
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // flat.itemsize
    counts = sizes[codes]
    ends = np.append(0, np.cumsum(counts))
    from_place = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], counts)
    placed = flat[from_place + np.arange(len(from_place))]
    return np.split(placed, ends[strings.offsets.to_numpy()[1:-1]])


def slices(batches: Iterator[pa.RecordBatch], rows: int | None) -> Iterator[pa.RecordBatch]:
    """The batches, cut into pieces of at most `rows` rows if that is given."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows or max(batch.num_rows, 1)):
            yield batch.slice(start, rows)


TextFunction = Callable[[list], Sequence[Sequence]]


def map_texts(df: DataFrame, keep: Sequence[str], text: str, outputs: str, make: Callable[[], TextFunction], rows: int | None = None) -> DataFrame:
    """The columns `keep` of `df` and the columns `outputs` (a DDL string) computed from `text`.

    `make` runs once in each task and returns a function from a batch of texts (NULL as None) to
    one sequence of values per output column. Other columns of `df` are not read. `rows` bounds the texts
    that are in work at once, where what is computed from them takes much memory.
    """
    kept = df.select(*keep)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(outputs).fields])
    arrow = to_arrow_schema(schema)
    n = len(keep)
    read, at = (kept, list(keep).index(text)) if text in keep else (df.select(*keep, df[text].alias(free_name(keep, "_text"))), n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in slices(batches, rows):
            found = function(batch.column(at).to_pylist())
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(n)]
            columns += [pa.array(values, arrow.field(n + i).type) for i, values in enumerate(found)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return read.mapInArrow(run, schema)

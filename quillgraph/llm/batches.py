"""Helpers for processing DataFrames in Python as size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillgraph.llm.arrays import to_bytes_and_offsets, iter_bounded_slices, run_offsets

BATCH_BYTES = 2**21
BATCH_ROWS = 4096

Columns = Sequence[np.ndarray | pa.Array | list]


class TextBatch:
    """A batch of texts, with nulls treated as empty. Text ``i`` is the UTF-8 in ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, strings: pa.Array):
        self.strings = pc.fill_null(strings.cast(pa.string()), "")
        self.data, self.bounds = to_bytes_and_offsets(self.strings)

    def __len__(self) -> int:
        return len(self.strings)

    def utf8(self, row: int) -> np.ndarray:
        """Return the UTF-8 bytes of the text at ``row``."""
        return self.data[self.bounds[row] : self.bounds[row + 1]]

    def decoded(self, row: int) -> str:
        """Decode the text at ``row``, substituting the replacement character for invalid UTF-8."""
        return str(self.utf8(row), "utf-8", "replace")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the true values per text in ``mask``, which has one entry per byte of ``data``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def words(self) -> tuple[pa.Array, np.ndarray]:
        """Split the texts on ASCII whitespace and return all words in order, with the row index of each."""
        token_lists = pc.ascii_split_whitespace(self.strings)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        return (
            tokens.filter(is_word),
            pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def temp_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], Columns],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, followed by the ``schema`` columns computed by ``func``."""
    computed_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    input_columns = list(dict.fromkeys([*passthrough_columns, "text"]))
    selected = docs.select(*map(column, input_columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches, max_bytes, max_rows):
            yield [*batch.columns[: len(passthrough_columns)], *func(texts)]

    # mapInArrow cannot read a column that has a dot in its name.
    renamed = selected.toDF(
        *[
            name if name == "text" else f"kept_{i}"
            for i, name in enumerate(input_columns)
        ]
    )
    return map_batches(
        renamed,
        process_batches,
        StructType(
            [
                *selected.schema.fields[: len(passthrough_columns)],
                *computed_schema.fields,
            ]
        ),
    )


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches to at most ``max_rows`` rows and ``max_bytes`` of ``text``. A longer text gets its own batch."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            TextBatch(batch["text"]).bounds, max_bytes, max_rows
        ):
            yield batch[row_slice], TextBatch(batch["text"][row_slice])


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by the integer ``key`` without splitting any group.

    Each batch holds at most ``max_rows`` rows, or a single larger group.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        offsets = run_offsets(combined[key].to_numpy())
        chunks = [
            combined[offsets[groups.start] : offsets[groups.stop]]
            for groups in iter_bounded_slices(offsets, max_rows)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def _to_arrow_array(
    values: np.ndarray | pa.Array | list, data_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )

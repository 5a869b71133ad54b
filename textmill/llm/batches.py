"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text that a Python worker takes apart at once (one text at least).
BLOCK_BYTES = 4 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_blocks(texts: pa.Array) -> Iterator[list[bytes | None]]:
    """The values of a binary array in lists of about ``BLOCK_BYTES`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def per_text(work: Callable[[list[bytes | None]], list], schema: str) -> Callable[[Column], Column]:
    """A column function that runs ``work`` over blocks of texts in Arrow batches.

    ``work`` gets UTF-8 texts and returns one value (a dict for a struct) for
    each. It is marked non-deterministic so that the optimiser never copies it
    into a filter and runs it twice.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    kind = to_arrow_type(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [pa.array(work(block), kind) for block in text_blocks(texts)]
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    udf = F.arrow_udf(run, schema).asNondeterministic()
    return lambda text: udf(text.cast("string").cast("binary"))


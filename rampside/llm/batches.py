"""Arrow UDF helpers for applying Python functions to texts in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rampside.llm.text import text_or_empty

CHUNK_BYTES = 1 << 19


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split an array of non-null texts into slices of at most `chunk_bytes` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def map_texts(
    batch_fn: Callable[[list[bytes]], Sequence],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `batch_fn` to the `text` column. It must return one value per UTF-8 encoded text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            batch_fn(texts[chunk].to_pylist())
            for chunk in iter_chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    return F.arrow_udf(apply, spark_type)(text_or_empty().cast("binary"))

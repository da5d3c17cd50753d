"""Helpers for vectorized text processing in Arrow UDFs, using size-bounded batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.runtime.workspace import ship_package

SLICE_BYTES = 1 << 19
N_CODE_POINTS = 0x110000


def text_of(name: str = "text") -> Column:
    """Sanitize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a unique column name that won't collide with any input column."""
    return f"scratch_{uuid.uuid4().hex}"


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, each no larger than ``max_bytes`` plus the size of its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def annotate_documents(
    docs: DataFrame, schema_ddl: str, batch_fn: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed by applying ``batch_fn`` to each batch of texts.

    Input columns with the same names are replaced. Only the text is sent to Python, and nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def annotate_batch(texts: pa.Array) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [annotate_batch(texts[batch]) for batch in iter_batch_slices(texts)]
        )

    result_col = temp_column_name()
    annotated = docs.withColumn(result_col, annotate_udf(text_of()))
    return annotated.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the ``len(texts) + 1`` offsets that delimit them."""
    strings = texts.to_pylist()
    bounds = np.cumsum([0, *map(len, strings)], dtype=np.int64)
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32), bounds


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match the pattern."""
    all_chars = (
        np.arange(N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(N_CODE_POINTS, bool)
    for match in regex.finditer(f"(?:{pattern})+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


class Tokens(NamedTuple):
    """The lower-cased tokens of a batch of texts. Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``."""

    words: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def text_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokenize(
    texts: pa.Array, word: str = r"[\p{L}\p{M}\p{N}]", mark: str | None = None
) -> Tokens:
    """Split texts into runs of ``word`` characters and single ``mark`` characters, with per-text code-point offsets."""
    lowered = pc.utf8_lower(texts)
    chars, bounds = code_points(lowered)
    in_word = character_class(word).take(chars)
    in_token = in_word | character_class(mark).take(chars) if mark else in_word

    continues_word = np.zeros(len(chars) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_token & ~continues_word[:-1])
    stops = np.flatnonzero(in_token & ~continues_word[1:]) + 1

    token_bytes = chars[in_token].tobytes().decode("utf-32-le").encode()
    lead_byte_offsets = np.flatnonzero(
        np.frombuffer(token_bytes + b" ", np.uint8) & 0xC0 != 0x80
    )
    offsets = lead_byte_offsets[np.concatenate([[0], np.cumsum(stops - starts)])]
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(token_bytes)
    )

    token_bounds = np.searchsorted(starts, bounds)
    return Tokens(
        words, token_bounds, starts - np.repeat(bounds[:-1], np.diff(token_bounds))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective mix of 64-bit integers, using its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))

"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random places into prefix, middle and suffix, and
written with the middle last (Bavarian et al., 2022).  The pieces are
whole words with the white space before them, so no word is ever torn.

The cutting is a pipeline of Arrow operations on whole columns: units are
split into lists, flattened with the number of their text, numbered, sorted
into three roles, put back into lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from edgeloom.llm.frames import make_room, read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Per cent of the texts that are rearranged, and of those, with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts worked on at once; one longer text is taken alone.
SLICE_BYTES = 4 << 20
# A byte that no UTF-8 text contains.
CUT = b"\xff"
UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"

RESULT = pa.struct(
    {"units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
)


def random_draws(doc_id: str, seed: int, count: int = 4) -> list[Column]:
    """Repeatable numbers below 2**32 for a row, from its id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts that stay below SLICE_BYTES."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, stop - start
        start = stop


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, choice: np.ndarray, order: np.ndarray,
              rearranged: int, suffix_first: int) -> pa.Array:
    """Arrow structs of RESULT for texts without nulls and their draws."""
    data = texts.cast(pa.large_binary())
    units = pc.split_pattern(pc.replace_substring_regex(data, pattern=UNIT, replacement=rb"\1" + CUT), pattern=CUT)
    values, parents = pc.list_flatten(units), pc.list_parent_indices(units)
    # The cut after a last word leaves an empty piece.
    given = pc.greater(pc.binary_length(values), 0)
    values, parents = values.filter(given), parents.filter(given).to_numpy()
    count = np.bincount(parents, minlength=len(texts))
    ordinal = np.arange(len(values)) - (np.cumsum(count) - count)[parents]

    one, other = first % (count + 1), second % (count + 1)
    start, stop = np.minimum(one, other), np.maximum(one, other)
    role = (ordinal >= start[parents]).astype(np.int8) + (ordinal >= stop[parents])

    def joined(which: int, sizes: np.ndarray) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, values.filter(pa.array(role == which)))
        return pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))

    prefix, middle, suffix = joined(0, start), joined(1, stop - start), joined(2, count - stop)
    p, s, m, none = (pa.scalar(t.encode(), pa.large_binary()) for t in (PREFIX, SUFFIX, MIDDLE, ""))
    marked = pc.match_substring_regex(data, pattern="|".join((PREFIX, SUFFIX, MIDDLE)))
    plain = pc.or_(marked, pa.array((count == 0) | (choice % 100 >= rearranged)))
    spm = pa.array(order % 100 < suffix_first)
    output = pc.if_else(
        plain,
        data,
        pc.if_else(
            spm,
            pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none),
        ),
    )
    form = pc.if_else(plain, PLAIN, pc.if_else(spm, SPM, PSM))
    chars = [pc.if_else(plain, None, pc.utf8_length(t.view(pa.large_string()))) for t in (prefix, middle)]
    columns = [pa.array(count, pa.int64()), form, *chars, output.view(pa.large_string())]
    return pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))


def fill_middle(docs: DataFrame, name: str = "middle", rearranged: int = REARRANGED,
                suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """Add ``name``: the text as training input, its form, and the number of
    units and of characters in its prefix and middle.

    Texts stay plain when the draw says so, when they are empty or null, and
    when they contain a marker, so every output can be turned back.  Only
    ``doc_id``, ``text`` and the seed decide; equal rows get equal results.
    An input column called ``name`` stays under a free variant of it.
    """

    def run(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        numbers = [d.to_numpy() for d in draws]
        parts = [
            rearrange(texts.slice(at, size), *(n[at : at + size] for n in numbers), rearranged, suffix_first)
            for at, size in slices(texts)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    # Marked as not repeatable only so that the optimizer never computes it twice.
    cut = F.arrow_udf(run, from_arrow_type(RESULT)).asNondeterministic()
    return make_room(docs, name).withColumn(name, cut("text", *random_draws("doc_id", seed)))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_middle` turned into ``output``."""
    pieces = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    psm, spm = (F.concat(*(F.get(pieces, F.lit(i)) for i in order)) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)


def middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, with digests of the result and of the text
    rebuilt from it."""
    done = fill_middle(read_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "middle.*")
    return done.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )

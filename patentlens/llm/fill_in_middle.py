"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Every document is cut at two places that its id draws, so a rerun gives the same
texts.  The cutting works on whole Arrow columns: texts become lists of code
points, the lists are flattened with the number of their parent, a code
point's place in its text tells its role, and the points of each role are
joined to one piece per text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the texts that stay as they are, and of the others whose suffix comes first.
PLAIN_PCT, SUFFIX_FIRST_PCT = 10, 20
#: Bytes of text that are cut at once; a longer text is cut alone.
STEP_BYTES = 1 << 20
PIECES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _units(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its code points, without copying the text."""
    texts = texts.cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[:bounds[-1]]
    starts = np.flatnonzero((data[bounds[0]:] & 0xC0) != 0x80) + bounds[0]
    points = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1])), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, bounds), points)


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """The parts of every text before code point ``first``, from there to ``second``, and from there on."""
    lists = _units(texts)
    points, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    places = pc.subtract(pa.array(np.arange(len(points))), pc.take(lists.offsets, parents))
    after = [pc.greater_equal(places, pc.take(cut, parents)) for cut in (first, second)]
    sizes = [first, pc.subtract(second, first), pc.subtract(pc.list_value_length(lists), second)]
    roles = [pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]]
    parts = []
    for role, size in zip(roles, sizes):
        ends = np.append(0, np.cumsum(size.to_numpy(zero_copy_only=False)))
        parts.append(pc.binary_join(pa.LargeListArray.from_arrays(ends, points.filter(role)), pa.scalar("", pa.large_string())))
    return parts


def _steps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``STEP_BYTES`` of text."""
    step = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // STEP_BYTES
    cuts = [0, *(np.flatnonzero(step[1:] != step[:-1]) + 1), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _steps(batch):
            prefix, middle, suffix = cut_texts(rows["text"], rows["first"], rows["second"])
            join = lambda *parts: pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*parts, "")])
            output = pc.case_when(pc.make_struct(pc.equal(rows["form"], "psm"), pc.equal(rows["form"], "spm")),
                                  join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                                  rows["text"].cast(pa.large_string()))
            cut = pc.not_equal(rows["form"], "plain")
            chars = lambda size: pc.if_else(cut, size, pa.scalar(None, pa.int64()))
            yield pa.record_batch({"doc_id": rows["doc_id"], "n": rows["n"], "form": rows["form"], "prefix_chars": chars(rows["first"]),
                                   "middle_chars": chars(pc.subtract(rows["second"], rows["first"])), "output": output.cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One training text per row of ``docs`` (doc_id, text).

    Returns doc_id, n (code points), form, prefix_chars, middle_chars and
    output.  Form ``psm`` is prefix, suffix, middle, each behind its mark; ``spm``
    begins with the suffix; ``plain`` is the text itself, with no cuts.  Empty and
    null texts, and texts that hold a mark, are plain.  Rows with the same
    doc_id, or without one, share their draws.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    cuts = [draw(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.col("text").rlike("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    form = (F.when((F.col("n") == 0) | marked | (draw(2) % 100 >= 100 - PLAIN_PCT), "plain")
            .when(draw(3) % 100 < SUFFIX_FIRST_PCT, "spm").otherwise("psm"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    rows = rows.withColumn("n", F.char_length("text").cast("long"))
    return rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second")).mapInArrow(_rearranged, PIECES)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    prefix, suffix = (F.when(form == "psm", F.get(parts, F.lit(i))).otherwise(F.get(parts, F.lit(3 - i))) for i in (1, 2))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.get(parts, F.lit(3)), suffix))


def fill_in_middle_digest(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of every document, with digests of its training text and of the text rebuilt from that."""
    texts = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

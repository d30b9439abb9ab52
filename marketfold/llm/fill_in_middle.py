"""Fill-in-the-middle training texts: a text is cut twice, and its middle is
moved to the end, behind marks, for a model to learn to fill gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.tasks import map_batches
from marketfold.llm.wavelet import WaveletMatrix, byte_kinds
from marketfold.sources.files import read_source

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"
#: Percentage of texts that stay as they are, and of suffix-first ones among the rest.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


def _cut_blocks(batch: pa.RecordBatch, unit: str) -> Iterator[pa.RecordBatch]:
    first, second = (batch[name].to_numpy() for name in ("first", "second"))
    for block in words.text_blocks(batch["text"]):
        rows = slice(block.first_row, block.first_row + block.n_texts)
        begin, end = block.offsets[:-1], block.offsets[1:]
        matrix = WaveletMatrix(byte_kinds(block))
        n = matrix.units(unit, begin, end)
        drawn = first[rows] % (n + 1), second[rows] % (n + 1)
        n_before, n_until = np.minimum(*drawn), np.maximum(*drawn)
        left, right = matrix.cut(unit, begin, end, n_before), matrix.cut(unit, begin, end, n_until)
        forms = batch["form"].slice(block.first_row, block.n_texts)
        data, marks = block.data.tobytes(), [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        outputs = []
        for form, a, b, c, d in zip(forms.to_pylist(), begin, left, right, end, strict=True):
            if form == "plain":
                outputs.append(data[a:d])
            elif form == "psm":
                outputs.append(b"".join((marks[0], data[a:b], marks[1], data[c:d], marks[2], data[b:c])))
            else:
                outputs.append(b"".join((marks[1], data[c:d], marks[0], data[a:b], marks[2], data[b:c])))
        plain = np.array(forms) == "plain"
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].slice(block.first_row, block.n_texts),
                pa.array(n),
                forms,
                pa.array(n_before, mask=plain),
                pa.array(n_until - n_before, mask=plain),
                pa.array(outputs, pa.binary()).cast(pa.string(), safe=False),
            ],
            ["doc_id", "n", "form", "prefix_units", "middle_units", "output"],
        )


def fill_in_middle(docs: DataFrame, unit: str = "characters", seed: int = 1) -> DataFrame:
    """Cut every whole text at two places drawn from its ``doc_id`` and ``seed``.

    ``unit`` is what is never cut apart: "characters" (code points), "words" or
    "lines". Returns ``doc_id``, ``n`` (units of the text), ``form``,
    ``prefix_units``, ``middle_units`` (null if plain) and ``output``. A ``psm``
    output holds prefix, suffix and middle, an ``spm`` one suffix, prefix and
    middle, each behind its mark. A text is ``plain``, left as it is, when it is
    empty, already holds a mark, or is drawn to be.

    A null text counts as empty. Rows that repeat a ``doc_id`` are cut by the same
    draw, as are all rows without one. Other columns of ``docs`` play no part.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    has_mark = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | has_mark | (drawn[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(drawn[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    texts = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), drawn[0].alias("first"), drawn[1].alias("second"), form.alias("form")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut_blocks(batch, unit)

    schema = "doc_id long, n long, form string, prefix_units long, middle_units long, output string"
    return map_batches(texts, cut, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text that a transformed one was made from."""
    parts = F.split(output, _ANY_MARK, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_middles(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents cut by characters: their form, the sizes of their parts, and
    digests of the transformed text and of the text restored from it."""
    cut = fill_in_middle(read_source(spark, source_dir, "documents"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

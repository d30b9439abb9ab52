"""Texts cut for filling in the middle, against a plain statement of the rule on
Python strings. The texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from marketfold.llm import words
from marketfold.llm.fill_in_middle import fill_in_middle, restored_text
from marketfold.llm.wavelet import WaveletMatrix, byte_kinds

EXTRA = "form string, output long, first string, n string"


def _units(text, unit):
    """Where each unit begins, then the text's end."""
    pattern = {"characters": r"(?s).", "words": r"[^ \t-\r]+", "lines": r"[^\n]*\n|[^\n]+"}[unit]
    return [m.start() for m in re.finditer(pattern, text)] + [len(text)]


def _expected(doc_id, text, unit):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    begins = _units(text, unit)
    n = len(begins) - 1
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    few, many = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = (begins[k] if k else 0 for k in (few, many))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", few, many - few, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", few, many - few, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    letters = "ab é漢🙂\n\t  .<>PSM"
    made = {i: "".join(rng.choice(letters) for _ in range(rng.randrange(40))) for i in range(300)}
    return {**made, 300: None, 301: "", 302: " \n ", 303: "has a <M> mark", 304: "<<P", 305: "длинный текст " * 90_000}


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_texts_are_cut_by_the_rule_and_restored(spark, texts, unit):
    rows = [(i, t, "x", 1, None, None) for i, t in texts.items()]
    rows += [rows[5], (None, "no id at all", None, None, "y", "z"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)
    cut = fill_in_middle(docs, unit)
    found = cut.withColumn("restored", restored_text(cut.output, cut.form)).collect()
    wanted = sorted((_expected(r[0], r[1], unit) + (r[1] or "",) for r in rows), key=repr)
    assert sorted((tuple(r)[1:] for r in found), key=repr) == wanted
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0), unit).count() == 0


def test_ranks_count_kinds(texts):
    import numpy as np
    import pyarrow as pa

    block = words.whole_block(pa.array(list(texts.values())[:303]))
    kinds = byte_kinds(block)
    matrix = WaveletMatrix(kinds)
    rng = np.random.default_rng(1)
    begin, end = np.sort(rng.integers(0, len(kinds) + 1, (2, 500)), axis=0)
    for kind in range(8):
        wanted = [int((kinds[a:b] == kind).sum()) for a, b in zip(begin, end, strict=True)]
        assert matrix.rank(kind, begin, end).tolist() == wanted

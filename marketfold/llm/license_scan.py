"""Licence mentions: short phrases, and templates compiled to token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.license_templates import IMPLIED, TEMPLATES
from marketfold.llm.tasks import map_batches
from marketfold.sources.files import read_source

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: How sure a phrase alone, or a whole template, makes the labels.
PHRASE_SCORE, TEMPLATE_SCORE = 0.5, 1.0

_WORD = re.compile(r"<</?optional>>|<<any \d+>>|<<version>>|[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


_NUMBER = re.compile(r"v?\d+")
VERSION_NUMBERS = 3


@dataclass
class Automaton:
    """States joined by words, by any word, by numbers, or by nothing; the last one
    accepts."""

    by_word: list[dict[str, list[int]]] = field(default_factory=lambda: [{}])
    by_any: list[list[int]] = field(default_factory=lambda: [[]])
    by_number: list[list[int]] = field(default_factory=lambda: [[]])
    free: list[list[int]] = field(default_factory=lambda: [[]])

    def _new(self) -> int:
        self.by_word.append({})
        self.by_any.append([])
        self.by_number.append([])
        self.free.append([])
        return len(self.by_word) - 1

    def _reach(self, states: set[int]) -> set[int]:
        queue = list(states)
        while queue:
            for state in self.free[queue.pop()]:
                if state not in states:
                    states.add(state)
                    queue.append(state)
        return states

    @classmethod
    def compile(cls, template: str) -> Automaton:
        """Optional regions get a free way around, replaceable ones a chain of
        any-word steps that may be left at every point."""
        made, at, opened = cls(), 0, []
        for token in _WORD.findall(template.lower()):
            if token == "<<optional>>":
                opened.append(at)
            elif token == "<</optional>>":
                made.free[opened.pop()].append(at)
            elif token.startswith("<<any"):
                steps = [at] + [made._new() for _ in range(int(token[6:-2]))]
                for here, there in zip(steps[:-1], steps[1:], strict=True):
                    made.by_any[here].append(there)
                    made.free[here].append(steps[-1])
                at = steps[-1]
            elif token == "<<version>>":
                steps = [at] + [made._new() for _ in range(VERSION_NUMBERS)]
                for here, there in zip(steps[:-1], steps[1:], strict=True):
                    made.by_number[here].append(there)
                    made.free[there].append(steps[-1])
                at = steps[-1]
            else:
                there = made._new()
                made.by_word[at].setdefault(token, []).append(there)
                at = there
        return made

    def accepts(self, tokens: list[str], start: int) -> bool:
        """Whether the mandatory wording stands at ``start``, word for word."""
        goal = len(self.by_word) - 1
        states = self._reach({0})
        while goal not in states:
            if not states or start >= len(tokens):
                return False
            word = tokens[start]
            after = {t for s in states for t in (*self.by_word[s].get(word, ()), *self.by_any[s])}
            if _NUMBER.fullmatch(word):
                after.update(t for s in states for t in self.by_number[s])
            states = self._reach(after)
            start += 1
        return True

    def first_words(self) -> set[str]:
        """Words with which an accepted text can begin."""
        return {word for state in self._reach({0}) for word in self.by_word[state]}


def _hashes(phrase: str) -> np.ndarray:
    block = words.whole_block(pa.array([phrase]))
    return words.split_words(block, words.SYMBOLS).hashes


def _places(hashes: np.ndarray, bounds: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """First words of the places where a phrase stands within one text."""
    at = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else []
    at = np.asarray(at, dtype=np.int64)
    for i, word in enumerate(phrase[1:], 1):
        at = at[hashes[at + i] == word]
    ends = bounds[np.searchsorted(bounds, at, side="right")]
    return at[at + len(phrase) <= ends]


class LicenseScanner:
    """Finds phrases and whole templates in blocks of texts."""

    def __init__(self, templates: dict[str, list[str]] | None = None):
        self.phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]
        self.automata = [
            (label, Automaton.compile(template))
            for label, variants in (TEMPLATES if templates is None else templates).items()
            for template in variants
        ]
        self.starts: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in self.automata:
            for word in automaton.first_words():
                self.starts.setdefault(int(_hashes(word)[0]), []).append((label, automaton))
        self.start_hashes = np.array(sorted(self.starts), dtype=np.uint64)

    def scan(self, block: words.TextBlock) -> Iterator[dict]:
        """One record per text."""
        block = block.lowered()
        split = words.split_words(block, words.SYMBOLS)
        found = [(label, _places(split.hashes, split.bounds, phrase)) for label, phrase in self.phrases]
        base: dict[int, list[tuple[int, str]]] = {}
        for label, places in found:
            for place, owner in zip(places, np.searchsorted(split.bounds, places, side="right") - 1, strict=True):
                base.setdefault(int(owner), []).append((int(place - split.bounds[owner]), label))
        templates = self._templates(block, split)
        for i in range(block.n_texts):
            phrases, labels = base.get(i, []), {label for _, label in base.get(i, [])}
            places = [place for place, _ in phrases]
            matched = templates.get(i, set())
            yield {
                "n_words": int(split.bounds[i + 1] - split.bounds[i]),
                "n_base": len(phrases),
                "first_word": min(places, default=None),
                "last_word": max(places, default=None),
                "base_labels": ",".join(sorted(labels)),
                "labels": ",".join(sorted(labels | matched)),
                "score": TEMPLATE_SCORE if matched else PHRASE_SCORE if phrases else 0.0,
            }

    def _templates(self, block: words.TextBlock, split: words.Words) -> dict[int, set[str]]:
        matched: dict[int, set[str]] = {}
        at = np.flatnonzero(np.isin(split.hashes, self.start_hashes))
        owners = np.searchsorted(split.bounds, at, side="right") - 1
        for place, owner in zip(at.tolist(), owners.tolist(), strict=True):
            tokens = _Tokens(block.data, split, int(split.bounds[owner + 1]))
            here = {label for label, automaton in self.starts[int(split.hashes[place])] if automaton.accepts(tokens, place)}
            here -= {IMPLIED[label] for label in here if label in IMPLIED}
            if here:
                matched.setdefault(owner, set()).update(here)
        return matched


class _Tokens:
    """A text's words, spelled out only when an automaton reads them."""

    def __init__(self, data: np.ndarray, split: words.Words, end: int):
        self._data, self._split, self._end = data, split, end

    def __len__(self) -> int:
        return self._end

    def __getitem__(self, i: int) -> str:
        return self._data[self._split.starts[i] : self._split.ends[i]].tobytes().decode("utf-8", "replace")


SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each whole text names or quotes.

    ``n_base`` counts the places where a phrase of ``PHRASES`` stands,
    ``first_word`` and ``last_word`` are the smallest and largest word positions
    of them (null without any), ``base_labels`` their labels. ``labels`` adds
    those of templates whose mandatory wording occurs exactly. ``score`` is 1 if
    a template matched, 0.5 for phrases alone, else 0. A null text is empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        schema = None
        for batch in batches:
            for block in words.text_blocks(batch["text"]):
                rows = list(scanner.scan(block))
                schema = schema or pa.schema(
                    [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
                    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
                )
                found = pa.RecordBatch.from_pylist(rows, schema)
                ids = batch["doc_id"].slice(block.first_row, block.n_texts)
                yield pa.RecordBatch.from_arrays([ids, *found.columns], ["doc_id", *found.schema.names])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), scan, SCHEMA)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence mentions of every document."""
    return scan_licenses(read_source(spark, source_dir, "documents"))

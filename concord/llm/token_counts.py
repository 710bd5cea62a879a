"""Token counts of texts, for length limits and training budgets.

Encoding is the cost, so it is done once for each fragment: a text is cut where
white space follows other text, and where the Latin letters that begin a word end.
A BPE tokenizer that treats runs of letters as words never joins tokens across such
a place, so the lengths of a text's fragments add up to the text's own length.
The texts of a batch are cut and their distinct fragments found by array
operations.  Plain words not met before go straight to the tokenizer's BPE model;
other new fragments are encoded in batches of equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())

PART_BYTES = 8 << 20  # text cut at once; longer texts are parts of their own
BATCH_BYTES = 1 << 18  # text handed to the tokenizer at once
KEPT_FRAGMENTS = 1_000_000  # remembered in each Python worker; then it starts afresh

_SPACE, _LETTER, _OTHER, _HIGH = 0, 1, 2, 3
_KINDS = np.array([_SPACE if b in b" \t\n\v\f\r" else _LETTER if chr(b).isalpha() and b < 128 else _OTHER if b < 128 else _HIGH for b in range(256)], np.uint8)


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of at most PART_BYTES each, longer ones alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PART_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def fragments(texts: pa.Array, whole_words: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The fragments of all ``texts`` in a row, and how many come before each text's first and after the last.

    Texts in ``whole_words`` are cut at white space only.  White space is ASCII
    here; beside a character of which it isn't sure, a text isn't cut.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    cuts = np.zeros(len(data) + 1, bool)
    if len(data):
        kinds = _KINDS[data]
        # U+00C0 to U+00FF are letters of two bytes, but for the signs of multiplication and division.
        lead = np.flatnonzero(data == 0xC3)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = _LETTER
        letter = kinds == _LETTER
        # Two-byte characters from U+00C0 on are no white space.
        sure = (kinds == _LETTER) | (kinds == _OTHER)
        sure[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cuts[1:-1] = (kinds[1:] == _SPACE) & sure[:-1]
        fresh = np.zeros(len(data) + 1, bool)
        fresh[ends] = True
        first = np.flatnonzero(letter & (fresh[:-1] | np.concatenate([[True], ~letter[:-1]])))
        end = np.flatnonzero(letter & (fresh[1:] | np.concatenate([~letter[1:], [True]]))) + 1
        begins = fresh[first] | (kinds[first - 1] == _SPACE)
        followed = np.append(kinds, _OTHER)[end] == _OTHER
        end = end[begins & followed]
        if whole_words.any():
            end = end[~whole_words[np.searchsorted(ends, end - 1, "right") - 1]]
        cuts[end] = True
    cuts[ends] = True
    offsets = np.flatnonzero(cuts)
    found = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return found.dictionary_encode(), np.searchsorted(offsets, ends)


def balanced(texts: Iterable[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The texts in batches of about ``size`` bytes each."""
    batch, total = [], 0
    for text in texts:
        batch.append(text)
        total += len(text.encode())
        if total >= size:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


class Remembered(dict):
    """What ``result`` makes of each fragment's token ids, encoded when first asked for."""

    def __init__(self, tokenizer_json: str, result: Callable[[list[int]], object]) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer, self.result = Tokenizer.from_str(tokenizer_json), result
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # What the model sees in place of each letter, and of the white space before a word, where it sees letters as one word.
        self.letters = {ord(letter): "".join(self._model_words(letter)) for letter in LETTERS}
        self.leads = {}
        for lead in ("", " ", "\n"):
            found, word = self._model_words(lead + LETTERS), LETTERS.translate(self.letters)
            if len(found) == 1 and found[0].endswith(word):
                self.leads[lead] = found[0].removesuffix(word)

    def _model_words(self, text: str) -> list[str]:
        """The words that the tokenizer hands to its model for a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return [word for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _learn(self, fragments: Iterable[str]) -> None:
        others = []
        for fragment in fragments:
            lead = fragment[0] if fragment[0] in " \n" else ""
            word = fragment[1:] if lead else fragment
            if lead in self.leads and word.isalpha() and (word.isascii() or max(word) <= "\xff"):
                self[fragment] = self.result([token.id for token in self.model.tokenize(self.leads[lead] + word.translate(self.letters))])
            else:
                others.append(fragment)
        for batch in balanced(others):
            encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            self.update((fragment, self.result(found.ids)) for fragment, found in zip(batch, encoded))

    def of(self, texts: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
        """The results of the texts' distinct fragments, which of them follow each other, and where each text begins and ends."""
        special = np.zeros(len(texts), bool)
        if self.special:  # letters beside special tokens may be part of them
            special = pc.match_substring_regex(texts, "|".join(map(re.escape, self.special))).to_numpy(zero_copy_only=False)
        found, ends = fragments(texts, special)
        distinct = found.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        if len(self) > KEPT_FRAGMENTS:
            self.clear()
        results = list(map(self.get, distinct))
        unknown = [at for at, result in enumerate(results) if result is None]
        self._learn(distinct[at] for at in unknown)
        for at in unknown:
            results[at] = self[distinct[at]]
        return results, found.indices.to_numpy(), ends


@lru_cache(maxsize=2)
def remembered(tokenizer_json: str, result: Callable[[list[int]], object]) -> Remembered:
    """One ``Remembered`` for all tasks that a Python worker runs."""
    return Remembered(tokenizer_json, result)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text).

    ``tokenizer_file`` is a BPE file of the tokenizers library, read on the
    driver.  No begin, end or other special token is added; the string of
    a special token inside a text counts as that token.  A null text counts as
    empty; repeated rows are counted each; other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = remembered(tokenizer_json, len)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            totals = [np.empty(0, np.int64)]
            for part in parts(texts):
                found, order, ends = lengths.of(part)
                totals.append(np.diff(np.concatenate([[0], np.cumsum(np.array(found, np.int64)[order])])[ends]))
            columns = [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(np.concatenate(totals))]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    counted = docs.select("doc_id", "text").mapInArrow(count, schema)
    return counted.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")

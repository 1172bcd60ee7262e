"""Token ids and token counts of whole texts, as the ``tokenizers`` library gives them.

A byte-pair vocabulary never merges across white space (or merges only with the one space that
leads a word), so a text's ids are the ids of its space-separated pieces in order. Words repeat, so
each task keeps the pieces it has met in a table of bounded size and runs the merges only for new
ones. A tokenizer whose definition does not prove this rule encodes each text whole, and so are texts
with one of its special strings, next to which white space is cut differently.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it.
WHITE = "\t-\r \x85\xa0  -     　"
LED_PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Characters that str.split() takes for white space and Unicode does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
# Letters of one code point and one lower-case form, then punctuation without an apostrophe.
PLAIN_PIECE = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")
PIECES_KEPT = 500_000


def tokenizer_definition(path: str) -> str:
    """The JSON text of a tokenizer file, small enough to travel with each task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _piece_rule(definition: str) -> str:
    """How texts may be cut: ``bare`` at white space, ``led`` before a word's leading space, or ``whole``."""
    spec = json.loads(definition)
    steps = spec.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    norm = spec.get("normalizer")
    norms = (norm.get("normalizers", [norm]) if norm else [])
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
        return "whole"
    if spec.get("post_processor") not in (None,) and spec["post_processor"].get("type") != "ByteLevel":
        return "whole"
    if spec.get("truncation") or spec.get("padding"):
        return "whole"
    if len(steps) == 1 and steps[0].get("type") == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not norms:
        return "led"
    if (len(steps) == 2 and steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "") and steps[1].get("type") == "ByteLevel" and not steps[1]["use_regex"]
            and [n["type"] for n in norms] == ["NFC", "Replace", "Lowercase"]):
        return "bare"
    return "whole"


class _Kept(dict):
    """Results by piece. Full tables stop growing; they start afresh once most look-ups miss."""

    def __init__(self, make):
        super().__init__()
        self.make, self.missed = make, 0

    def __missing__(self, piece):
        value = self.make(piece)
        if len(self) < PIECES_KEPT:
            self[piece] = value
        else:
            self.missed += 1
            if self.missed > 4 * PIECES_KEPT:
                self.clear()
                self.missed = 0
        return value


class TextEncoder:
    """Encodes whole texts with one tokenizer. ``single`` holds vocabulary strings known to encode
    alone as one token (see ``whole_tokens``)."""

    def __init__(self, definition: str, single: frozenset[str] = frozenset()):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_str(definition)
        self.rule = _piece_rule(definition)
        self.added = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.single = single
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: level.pre_tokenize_str(chr(c))[0][0] for c in [32, *range(33, 127), *range(161, 256)]}
        self._bytes = _Kept(lambda piece: np.array(self._ids(piece), dtype="<u4").tobytes())
        self._counts = _Kept(self._count)

    def _parts(self, piece: str) -> list[str] | None:
        """The pre-tokens of a plain piece in the vocabulary's alphabet; None for any other piece."""
        found = PLAIN_PIECE.fullmatch(piece)
        if not found or not found[1].strip(" "):
            return None
        word = found[1].lower() if self.rule == "bare" else found[1]
        return [x.translate(self.alphabet) for x in (word, found[2]) if x]

    def _ids(self, piece: str) -> list[int]:
        parts = self._parts(piece)
        if parts is None:
            return self.library.encode(piece, add_special_tokens=False).ids
        return [t.id for part in parts for t in self.library.model.tokenize(part)]

    def _count(self, piece: str) -> int:
        parts = self._parts(piece)
        if parts is None:
            return len(self.library.encode(piece, add_special_tokens=False).ids)
        return sum(1 if part in self.single else len(self.library.model.tokenize(part)) for part in parts)

    def _pieces(self, text: str) -> list[str] | None:
        if self.rule == "led" and not any(special in text for special in self.added):
            return LED_PIECE.findall(text)
        if self.rule == "bare" and not SEPARATORS.search(text):
            return text.split()
        return None

    def ids(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        text = text or ""
        pieces = self._pieces(text)
        if pieces is None:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join(map(self._bytes.__getitem__, pieces))

    def count(self, text: str | None) -> int:
        text = text or ""
        pieces = self._pieces(text)
        if pieces is None:
            return len(self.library.encode(text, add_special_tokens=False).ids)
        return sum(map(self._counts.__getitem__, pieces))


_ENCODERS: dict = {}


def encoder(definition: str, single: frozenset[str] = frozenset()) -> TextEncoder:
    """This process's encoder for a tokenizer; its table of pieces serves all tasks that run here."""
    key = (hash(definition), len(single))
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition, single)
    return _ENCODERS[key]


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly their own token.

    Most entries do, but not all: a merge of lower rank can split an entry before it is complete.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    return frozenset(word for word, i in library.get_vocab(with_added_tokens=False).items()
                     if [t.id for t in library.model.tokenize(word)] == [i])


def token_counts(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    Pre-tokens that are whole vocabulary entries count as one token by look-up; only the rest run
    the merges. A null text counts as empty. Other columns of ``docs`` are left out.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((definition, whole_tokens(definition)))

    def count(batches):
        tokens = encoder(*shared.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([tokens.count(t) for t in part.column(1).to_pylist()], pa.int64()), part.column(2)],
                    names=["doc_id", "n_tokens", "n_bytes"])

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Tokenizer ids of whole texts, fast enough for a corpus, and token counts per section of a text."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_SPECIAL = "<|"  # how special tokens begin
_LONG_SPACE = re.compile(r"\s{1000}")
# How byte-level BPE tokenizers split text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, to be sent to the tasks. Default: the byte-level BPE in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """The ids of whole texts under a tokenizer; a quicker library does the work where it gives the same ids."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.ranked = self._ranked(json.loads(spec))

    @staticmethod
    def _ranked(spec: dict) -> tiktoken.Encoding | None:
        """The same vocabulary for a quicker library, if its ids stand in the order of the merges, as that one needs."""
        vocabulary, merges = spec["model"].get("vocab", {}), spec["model"].get("merges", [])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        ids = [vocabulary.get("".join(p)) for p in pairs]
        if not ids or None in ids or ids != sorted(ids) or spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space"):
            return None
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in spec.get("added_tokens", [])}
        if not all(t.startswith(_SPECIAL) for t in special):
            return None
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(vocabulary)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        found = []
        for text in texts:
            # Texts with special tokens, and white space too long for the quicker library's pattern, take the plain way.
            if self.ranked and text and _SPECIAL not in text and not _LONG_SPACE.search(text):
                found.append(self.ranked.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes())
            else:
                found.append(array("I", self.tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes())
        return found

    def sizes(self) -> np.ndarray:
        """How many bytes of text each id stands for."""
        special = self.tokenizer.get_added_tokens_decoder()
        size = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            size[i] = len(token.encode()) if i in special else len(token)
        return size


def tokens_by_section(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tokens per section, from the sections' end offsets and the tokens' sizes, both in bytes.

    A token that crosses a boundary counts for the section that holds most of it, the earlier one of equals."""
    to = np.cumsum(sizes)
    at = to - sizes
    section, last = np.searchsorted(ends, at, side="right"), np.searchsorted(ends, to - 1, side="right")
    for i in np.flatnonzero(section != last):
        edges = np.clip(np.concatenate([[at[i]], ends[section[i] : last[i] + 1]]), at[i], to[i])
        section[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(np.minimum(section, len(ends) - 1), minlength=len(ends))


def count_section_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line of each text: `id_col`, `section` (from 0), `n_bytes` (with the line feed) and `n_tokens`.

    Each text is encoded once, as a whole, and its tokens are attributed by their offsets, so the counts of a
    text add up to its tokens. A null or empty text has one section without tokens. `tokenizer`: see `read_tokenizer`."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value)
        size = encoder.sizes()
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                texts = batch.column("text").to_pylist()
                ends, counts = [], []
                for text, ids in zip(texts, encoder.encode(texts), strict=True):
                    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
                    ends.append(np.append(np.flatnonzero(raw == 10) + 1, len(raw)))
                    counts.append(tokens_by_section(ends[-1], size[np.frombuffer(ids, dtype="<u4")]))
                lengths = [len(e) for e in ends]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(np.repeat(np.arange(len(texts)), lengths))),
                    pa.array(np.concatenate([np.arange(n) for n in lengths]), pa.int64()),
                    pa.array(np.concatenate([np.diff(e, prepend=0) for e in ends]), pa.int64()),
                    pa.array(np.concatenate(counts), pa.int64()),
                ], ["id", "section", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, f"id {kind}, section long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)

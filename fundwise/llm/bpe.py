"""Byte-pair encoding of whole texts by backtracking, and decoding from an offset table.

The usual way applies merges one by one in rank order. The same tokens follow from
two facts: a sequence of tokens is the encoding of its text exactly when each two
neighbours are (they are compatible), and an encoding is found by taking the longest
token at each place and stepping back when it does not fit its neighbour. An
Aho-Corasick automaton finds all tokens in a word in one pass, and compatibility of a
pair is worked out once from the merge table and then looked up.

A token that ends a word differs from the same letters inside one. Within this module
a word's last byte is therefore a symbol of its own, so both kinds are plain strings.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwise.llm.chunks import ChunkEncoder

# Last byte of a word, as a symbol: its code plus this.
_END = 0x1000
_KEPT_PAIRS = 2_000_000


def _byte_symbols() -> dict[str, int]:
    """Printable stand-ins that vocabulary files use for bytes, and the bytes they stand for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class OffsetTable:
    """Byte strings by id in one blob; renders arrays of ids, with a space between them."""

    def __init__(self, strings: list[bytes]):
        strings = [s + b" " for s in strings]
        self.blob = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self.starts = np.cumsum([0, *map(len, strings)])

    def render(self, ids: np.ndarray) -> Iterator[bytes]:
        """The strings of `ids`, in pieces; the last space is left out."""
        for at in range(0, len(ids), 50_000):
            part = ids[at : at + 50_000]
            starts, sizes = self.starts[part], self.starts[part + 1] - self.starts[part]
            ends = np.cumsum(sizes)
            piece = self.blob[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]
            yield piece[: len(piece) - (at + 50_000 >= len(ids))].tobytes()


class BacktrackingBpe:
    """Encoder and decoder of one vocabulary file with word-end tokens (`</w>`)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        symbols = _byte_symbols()

        def inner(token: str) -> str:
            ends = token.endswith(suffix)
            codes = [symbols[c] for c in (token[: -len(suffix)] if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + _END * ends)

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        self.codes = {"": b""} | {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.prefixes: dict[str, str] = {}
        self.tokens = OffsetTable([names.get(i, "").encode() for i in range(max(names) + 1)])
        self.decimals = OffsetTable([b"%d" % i for i in range(max(names) + 1)])
        self.merge_rank, self.made_by = {}, {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(inner, pair if isinstance(pair, list) else pair.split(" "))
            self.merge_rank[a, b] = rank
            self.made_by.setdefault(a + b, (rank, a, b))
        self.finder = ahocorasick.Automaton()
        for token in self.ids:
            self.finder.add_word(token, len(token))
        self.finder.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)))
        # The split pattern of the vocabulary file; white space is not part of any match.
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.known_words: dict[str, bytes] = {}
        self.chunks = ChunkEncoder(lambda new: map(self._chunk, new), lower=True)

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging the text of two tokens by rank gives back these two tokens.

        Undo the merges that made the tokens, latest first. Where the parts that touch
        could have merged before that, the boundary would not have survived.
        """
        known = self.fits.get((a, b))
        if known is not None:
            return known
        left, right, before, fits = a, b, (len(self.merge_rank), 0), True
        while fits:
            rank = self.merge_rank.get((left, right))
            # Equal ranks merge from left to right: the left token, the boundary, the right token.
            if rank is not None and (rank, 1) < before:
                fits = False
                break
            made_left, made_right = self.made_by.get(left), self.made_by.get(right)
            if made_left is None and made_right is None:
                break
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                before, left = (made_left[0], 0), made_left[2]
            else:
                before, right = (made_right[0], 2), made_right[1]
        if len(self.fits) >= _KEPT_PAIRS:
            self.fits.clear()
        self.fits[a, b] = fits
        return fits

    def word(self, word: str) -> bytes:
        """Ids of one word, whose last symbol is marked as its end."""
        whole = self.ids.get(word)
        if whole is not None and self._is_own_encoding(word):
            return self.codes[word]
        longest = [0] * len(word)
        for end, size in self.finder.iter(word):
            longest[end - size + 1] = size  # the ends come in order, so the longest token stays
        tokens, at, fits, failed = [""], 0, self.fits, set()
        token = word[: longest[0]]
        while True:
            last = tokens[-1]
            while token:
                fit = fits.get((last, token)) if last else True
                if (self.compatible(last, token) if fit is None else fit) and at + len(token) not in failed:
                    break
                token = self.shorter(token)
            if token:
                tokens.append(token)
                at += len(token)
                if at == len(word):
                    return b"".join(map(self.codes.__getitem__, tokens))
                token = word[at : at + longest[at]]
            else:
                # Nothing fits here after the last token, and no other token leads here.
                failed.add(at)
                token = self.shorter(tokens.pop())
                at -= len(last)

    def shorter(self, token: str) -> str:
        """The longest vocabulary entry that begins `token` and is shorter, or ''."""
        found = self.prefixes.get(token)
        if found is None:
            found = token[:-1]
            while found and found not in self.ids:
                found = found[:-1]
            self.prefixes[token] = found
        return found

    @cache
    def _is_own_encoding(self, token: str) -> bool:
        """Whether a vocabulary entry is reachable by merges, and so encodes itself."""
        made = self.made_by.get(token)
        return made is None or (
            self._is_own_encoding(made[1]) and self._is_own_encoding(made[2]) and self.compatible_parts(made)
        )

    def compatible_parts(self, made: tuple[int, str, str]) -> bool:
        """Whether the parts of a merge stand side by side until that merge joins them."""
        rank, a, b = made
        kept = self.merge_rank.pop((a, b))
        try:
            self.fits.pop((a, b), None)
            return self.compatible(a, b)
        finally:
            self.fits.pop((a, b), None)
            self.merge_rank[a, b] = kept

    def _chunk(self, chunk: bytes) -> bytes:
        text, out, at = chunk.decode("utf-8"), [], 0
        for special in self.split_special.finditer(text) if "<|" in text else ():
            out += [self._plain(text[at : special.start()]), self.special[special[0]].to_bytes(4, "little")]
            at = special.end()
        return b"".join([*out, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # One letter at a time: the form of a sigma does not depend on its place.
        text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        out = []
        for word in self.words.findall(text):
            ids = self.known_words.get(word)
            if ids is None:
                data = word.encode().decode("latin-1")
                ids = self.word(data[:-1] + chr(ord(data[-1]) + _END))
                if len(self.known_words) >= 300_000:
                    self.known_words.clear()
                self.known_words[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        return self.chunks.ids(texts)

    def decode(self, ids: np.ndarray) -> Iterator[bytes]:
        """UTF-8 text of `ids`, in pieces: the tokens as the vocabulary writes them, space between."""
        return self.tokens.render(ids)


@cache
def _codec(name: str) -> BacktrackingBpe:
    return BacktrackingBpe(SparkFiles.get(name))


def _joined_hash(pieces: Iterator[bytes]) -> str:
    digest = sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def _run(name: str, with_ids: bool, with_digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for start in range(0, len(texts), 500):
                ids = codec.encode([t.as_py() for t in texts.slice(start, 500)])
                columns = {"id": batch.column(0).slice(start, 500), "n_tokens": pa.array([len(i) for i in ids], pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.array(ids, pa.list_(pa.int32()))
                if with_digests:
                    columns["ids_sha256"] = pa.array([_joined_hash(codec.decimals.render(i)) for i in ids], pa.string())
                    columns["decoded_sha256"] = pa.array([_joined_hash(codec.decode(i)) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def bpe_encode(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
    with_digests: bool = False,
) -> DataFrame:
    """Encode whole texts with the vocabulary file at path `vocabulary`.

    Returns one row per input row: the id, `n_tokens`, with `with_ids` the array
    `token_ids`, and with `with_digests` two SHA-256 digests: `ids_sha256` of the
    decimal ids joined by a space, and `decoded_sha256` of the text decoded from them.
    Null and empty texts have no tokens; repeated rows stay; other columns are ignored.
    The file is sent to the executors once.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint" + ", token_ids array<int>" * with_ids
    schema += ", ids_sha256 string, decoded_sha256 string" * with_digests
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    name = vocabulary.rstrip("/").rpartition("/")[2]
    return rows.mapInArrow(_run(name, with_ids, with_digests), schema).withColumnRenamed("id", id_col)

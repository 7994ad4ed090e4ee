"""Token ids of texts whose tokenizer drops white space, one distinct chunk at a time.

Such a tokenizer treats each run of characters between white space on its own, so
equal runs always get equal ids. Most runs of a corpus are repeats: each worker keeps
the ids of the runs it has met, and only new runs reach the encoder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_CHUNKS = 1_000_000


class ChunkEncoder:
    """`encode_new` turns a list of chunks (UTF-8) into their ids as little-endian uint32 bytes.

    For a tokenizer that lower-cases, chunks that differ in A-Z alone are one; texts that
    may hold special tokens, which keep their case, are left as they are.
    """

    def __init__(self, encode_new: Callable[[list[bytes]], Iterable[bytes]], lower: bool, kept: int = KEPT_CHUNKS):
        self.encode_new, self.lower, self.kept, self.known = encode_new, lower, kept, {}

    def ids(self, texts: list[bytes | None] | pa.Array) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        if not len(texts):
            return []
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary())).view(pa.string())
        if self.lower:
            texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        chunks = split.flatten().dictionary_encode()
        met = chunks.dictionary.cast(pa.binary()).to_pylist()
        if len(self.known) > self.kept:
            self.known = {c: self.known[c] for c in met if c in self.known}  # frequent chunks soon return
        new = [c for c in met if c not in self.known]
        self.known.update(zip(new, self.encode_new(new)))
        found = [self.known[c] for c in met]
        # Put the ids of all chunks behind each other, in the order of the texts.
        flat, place = np.frombuffer(b"".join(found), dtype="<u4"), np.asarray(chunks.indices)
        each = np.fromiter(map(len, found), np.int64, len(found)) // 4
        sizes, starts = each[place], (np.cumsum(each) - each)[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return np.split(ids, ends[np.asarray(split.offsets)[1:-1] - split.offsets[0].as_py()])

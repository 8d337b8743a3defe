"""Pack tokenized documents into fixed-length training sequences.

Each partition packs its own documents in one pass with a fixed number of open windows,
so memory does not grow with the data and nothing is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetlens.llm.common import ship_code

END_OF_TEXT = 1
SEQUENCE_LENGTH = 2048
OPEN_WINDOWS = 32

_ID_BYTES = 4  # ids are little-endian unsigned 32-bit integers
_PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


# How byte-level vocabularies cut a text before merging; possessive, so long runs take one pass.
_PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for a byte-level BPE ``definition`` (JSON).

    Merges must be listed in the order of their ids; then merging by smallest id gives the
    same ids as merging by the list. Special tokens in a text keep their own ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parsed = json.loads(definition)
    vocabulary = parsed["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parsed["model"]["merges"]]
    if parsed["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("not a byte-level vocabulary with merges in the order of their ids")
    # The vocabulary writes visible bytes as themselves, the others as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in vocabulary.items() if word not in special}
    encoding = tiktoken.Encoding("packing", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
    tokenizer = Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of a million signs or so is too long for its pattern
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Packer:
    """Places pieces of documents into a bounded set of open windows.

    A piece goes into the open window that it fills best. When it fits none and no new
    window may open, the fullest is topped up with the start of the piece and emitted.
    """

    def __init__(self, length: int = SEQUENCE_LENGTH, windows: int = OPEN_WINDOWS):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list]] = []  # tokens so far, pieces

    def add(self, doc: object, start: int, size: int) -> Iterator[list]:
        """Place tokens ``start`` to ``start + size`` of ``doc``; yields finished windows."""
        while size >= self.length:
            yield [(doc, start, self.length)]
            start, size = start + self.length, size - self.length
        while size:
            fits = [i for i, (used, _) in enumerate(self.open) if used + size <= self.length]
            if fits:
                best = max(fits, key=lambda i: self.open[i][0])
            elif len(self.open) < self.windows:
                self.open.append((0, []))
                best = len(self.open) - 1
            else:
                best = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open[best]
            take = min(size, self.length - used)
            pieces.append((doc, start, take))
            start, size = start + take, size - take
            if used + take == self.length:
                self.open.pop(best)
                yield pieces
            else:
                self.open[best] = (used + take, pieces)

    def finish(self) -> Iterator[list]:
        """Merge the windows left open into full ones; the rest ends at powers of two."""
        left = [piece for _, pieces in self.open for piece in pieces]
        total = sum(size for *_, size in left)
        self.open = []
        while total:
            room = self.length if total >= self.length else 1 << (total.bit_length() - 1)
            total -= room
            window = []
            while room:
                doc, start, size = left.pop()
                take = min(room, size)
                window.append((doc, start, take))
                room -= take
                if take < size:
                    left.append((doc, start + take, size - take))
            yield window


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: where it starts among the document's ids,
    its ids (little-endian unsigned 32-bit), the sequence it lies in and its offset there.
    Every document ends with ``END_OF_TEXT``, so a null or empty text is one token. Every
    sequence is full but for at most a few per partition, whose lengths are powers of two.
    ``length`` must be a power of two below 2^24. Only ``doc_id`` and ``text`` are read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ship_code(docs.sparkSession)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = text_encoder(definition.value), Packer(length, windows)
        end = END_OF_TEXT.to_bytes(_ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(finished: Iterable[list]) -> None:
            nonlocal sequence
            for window in finished:
                offset = 0
                for (doc_id, ids), start, size in window:
                    part = ids[start * _ID_BYTES : (start + size) * _ID_BYTES]
                    rows.append((doc_id, start, size, part, len(ids) // _ID_BYTES, sequence, offset))
                    offset += size
                sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for given in batches:
            for at in range(0, given.num_rows, 500):
                few = given.slice(at, 500)
                for doc_id, text in zip(few.column("doc_id").to_pylist(), few.column("text").to_pylist()):
                    ids = encode(text or "").astype("<u4").tobytes() + end
                    place(packer.add((doc_id, ids), 0, len(ids) // _ID_BYTES))
                yield batch()
        place(packer.finish())
        yield batch()

    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64())
                        for n, t in (field.split() for field in _PIECES.split(", "))])
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, _PIECES)

"""Packing tokenised documents into fixed-length training sequences.

A document becomes one token stream, cut into full windows and one remainder.
Remainders are packed with minimum slack: for the longest length left, a
subset-sum over the bits of an integer finds the other lengths that fill the
window closest to its capacity, and walking the stored steps back gives how many
of each are taken. The search sees counts of lengths only, at most one per
length below the window, however many documents there are. A found mix of
lengths is used again for as long as the counts last.

Spark then ranks the pieces of each length and hands every rank its sequence
and offset.
"""

from __future__ import annotations

import os
import string
import threading
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.context import ensure_checkpoint_dir
from reviewlens.llm.batches import read_documents, text_slices
from reviewlens.llm.memory import Memory
from reviewlens.llm.ranking import rank_within

WINDOW = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes of remembered words in each of two generations. A Python worker keeps them from task to task.
MEMORY_BYTES = 64 << 20
#: Seconds without a packing task after which a worker drops them and the tokenizer.
IDLE_SECONDS = 3
MARKS = string.punctuation.encode()

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokens:
    """Token ids of texts, as little-endian 32-bit integers, remembered by word.

    The vocabulary's tokens never cross white space, so a text's ids are those of
    its words in turn; nor do they join letters with closing marks. What is remembered
    is bounded, and forgotten once the worker goes on to other jobs.

    A text that holds one of the vocabulary's special strings, such as an end mark, is
    encoded whole, as these are found anywhere and only in their exact case.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a word in lower case may look like one
        self.path = path
        self.idle = threading.Timer(0, lambda: None)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.memory = Memory(MEMORY_BYTES)

    @cached_property
    def whole(self) -> Tokenizer:
        """For the few texts with a special string."""
        return Tokenizer.from_file(self.path)

    def forget_when_idle(self) -> None:
        self.idle = threading.Timer(IDLE_SECONDS, _word_tokens.cache_clear)
        self.idle.daemon = True
        self.idle.start()

    def _words(self, text: bytes) -> list[bytes]:
        # A combining mark (0xCC begins most) may join a small letter but not the capital, so such texts keep their case.
        return (text.lower() if self.ignores_case and b"\xcc" not in text else text).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        whole = {i: self.whole.encode(t.decode(), add_special_tokens=False).ids for i, t in enumerate(texts) if any(s in t for s in self.special)}
        split = [[] if i in whole else self._words(t) for i, t in enumerate(texts)]
        memory = self.memory
        new, known = memory.missing(set().union(*split)), memory.known
        # Closing marks after an ASCII letter are tokens of their own, so that "word," needs only "word" and ",".
        stems = {w: stem for w in new if (stem := w.rstrip(MARKS)) != w and stem[-1:].isalpha()}
        bare = {w for w in new if w not in stems}.union(stems.values(), (w[len(stem) :] for w, stem in stems.items()))
        bare = [w for w in bare if w not in known]
        for i in range(0, len(bare), 10_000):
            part = bare[i : i + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            memory.keep((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, found))
        memory.keep((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items())
        return [np.array(whole[i], "<u4").tobytes() if i in whole else b"".join(map(known.__getitem__, words)) for i, words in enumerate(split)]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's token stream, ended by ``end_id``, cut into full windows and a remainder."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer_path)
        words.idle.cancel()
        for rows, texts in text_slices(batches, "text"):
            row, start, length, crc, total = [], [], [], [], []
            for i, ids in enumerate(words.encode(texts)):
                ids += end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            columns = [rows.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        words.forget_when_idle()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the greatest sum of at most ``room``.

    Bit s of an integer tells whether sum s can be reached. Each length is taken in
    lots of 1, 2, 4, ... pieces, so that few steps cover any count. Longer lengths
    come first; the steps end once ``room`` itself is reached.
    """
    reach, limit, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            lot = min(lot, left)
            steps.append((length, lot, reach))
            reach |= reach << length * lot & limit
            left -= lot
            lot *= 2
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + lot
            total -= length * lot
    return taken


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})``: mixes of lengths that use up ``counts``, each for some windows."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        mix = closest_fill({k: n for k, n in left.items() if n}, window - longest)
        left[longest] += 1
        mix[longest] = mix.get(longest, 0) + 1
        times = min(left[k] // n for k, n in mix.items())
        plan.append((times, mix))
        for k, n in mix.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return plan


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``window`` tokens.

    Sequences have gapless offsets from 0. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # For each length, in order: ranks from `first` on go to windows from `base` on, `n` pieces in each, from `at` on.
    slots: dict[int, list[tuple[int, int, int, int]]] = {k: [] for k in counts}
    used, base = dict.fromkeys(counts, 0), 0
    for times, mix in plan_windows(counts, window):
        at = 0
        for length, n in mix.items():
            slots[length].append((used[length], base, n, at))
            used[length] += times * n
            at += length * n
        base += times
    table = {k: np.array(v, np.int64) for k, v in slots.items()}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, rank = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for k in np.unique(length):
                own = length == k
                first, start, n, at = table[int(k)][np.searchsorted(table[int(k)][:, 0], rank[own], "right") - 1].T
                sequence[own] = start + (rank[own] - first) // n
                offset[own] = at + (rank[own] - first) % n * k
            kept = rows.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    ranked = rank_within(pieces, ["length"], spread=["doc_id", "start", "ids_crc32"], order=["doc_id", "start", "ids_crc32"])
    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    Every token lies in one piece. A NULL or empty text is one piece that holds only
    ``end_id``. Repeated rows, and rows without a ``doc_id``, are packed each for
    itself. The tokenizer file must be at the same path on every machine; by default
    it is taken from the folder in TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(docs, path, window, end_id), window)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, tables_dir))

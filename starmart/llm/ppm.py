"""Language-model scores by prediction by partial matching.

A text is read as one run of bytes: its lower-case words with a space between two, and an end.
A byte is predicted by the longest context of up to ``ORDER`` bytes before it that was seen in
the training texts, across spaces and back to before the text's first byte.  If the byte never
followed that context, an escape is paid, with the chance that the number of different
followers suggests, and the next shorter context predicts among the bytes not yet ruled out.
What no context knows is equally likely.

Within a text the chances adapt: bytes that already followed a context there become likelier, as
if the model's forecast had been seen after it ``TRUST`` times before.

A gram is a byte behind its full context.  Its chance is the same wherever it stands, so it is
found once per different gram.  The grams are a table that grows with the corpus; no task holds
all of it.  Texts are grouped into chunks, and each chunk fetches the grams and words it holds.
Grams and words are dealt over as many parts as there are chunks, and travel compressed: one row per chunk
and part.  So do the texts of a chunk.

A NULL or empty text has one token, its end.  Without training texts every byte costs the
same.  Repeated rows are each scored, and each counts in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from starmart.llm.rows import remainder
from starmart.session import fresh_folder

ORDER = 5
#: How many bytes after a context the model's forecast weighs as much as.
TRUST = 30
#: The end of a text, as a byte that no UTF-8 text can hold; also what stands before its first byte.
END = b"\xff"
CHUNK_BYTES = 8_000_000
#: Bytes whose grams are held as arrays at a time, and what a text counts for besides its own.
SLICE_BYTES = 2_000_000
_TEXT_BYTES = 64
#: Grams that a task gathers before it merges them with those it has.
BUFFER_GRAMS = 1_000_000
#: Odd, so that its multiples spread numbers evenly over their upper bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Different grams whose chances one task finds at a time, about.
PART_GRAMS = 200_000
#: Grams up to this length are few enough for every task to hold.
SHORT = 3
_GRAM_BITS = 8 * (ORDER + 1)


def list_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends: the text's number, and the gram."""
    before = END * ORDER
    data = np.frombuffer(before + b"".join(t + before for t in texts), np.uint8)
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    grams = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        grams = (grams << 8) | data[k:len(grams) + k]
    return text, grams[np.arange(len(text)) + text * (ORDER - 1)]


def packed(grams: np.ndarray) -> bytes:
    """Sorted grams as their differences, all lowest bytes first, then all second ones: these compress well."""
    return compress(np.diff(grams, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel())


def numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """All numbers of compressed arrays, in the order of the rows."""
    return np.frombuffer(b"".join(decompress(v.as_py()) for v in column), kind)


def packed_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked_rows(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    """A chunk's packed rows, some ``SLICE_BYTES`` at a time, each with the chunk's number."""
    chunk, rows, size = None, [], 0
    for b in batches:
        for chunk, texts in zip(b["chunk"], b["texts"]):
            rows.append(unpacked_rows(texts.as_py()))
            size += rows[-1].nbytes
            if size > SLICE_BYTES:
                yield chunk, pa.concat_tables(rows)
                rows, size = [], 0
    if rows:
        yield chunk, pa.concat_tables(rows)


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part each gram is dealt to, by a hash of the whole gram."""
    return ((grams.astype(np.uint64) * _SPREAD >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def by_part(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal parts together and keeps it within them, and where each part starts and ends."""
    order = np.argsort(part, kind="stable")
    return order, np.flatnonzero(np.diff(part[order], prepend=-1, append=-1)) if len(part) else np.zeros(1, np.int64)


def joined(words: pa.Array, edges: np.ndarray) -> pa.Array:
    """The words between two edges as one compressed value, with spaces between."""
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words), b" ")
    return pa.array([compress(t.as_py()) for t in texts], pa.binary())


def separated(rows: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of such values, and the edges."""
    lists = pc.split_pattern(pa.array([decompress(r.as_py()) for r in rows], pa.binary()), b" ")
    return lists.flatten(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy()))).astype(np.int64)


def _find(table: np.ndarray, values: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """What the columns hold for values of a sorted table; 0 for others."""
    if not len(table):
        return [np.zeros(len(values)) for _ in columns]
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return [np.where(table[at] == values, c[at], 0) for c in columns]


class Level:
    """Grams cut to their last ``length`` bytes, how often each was seen, and their contexts."""

    def __init__(self, grams: np.ndarray, times: np.ndarray, length: int):
        self.mask = (1 << 8 * length) - 1
        self.grams, which = np.unique(grams & self.mask, return_inverse=True)
        self.times = np.bincount(which, times, len(self.grams))
        self.contexts, self.context = np.unique(self.grams >> 8, return_inverse=True)
        self.total = np.bincount(self.context, self.times, len(self.contexts))
        self.kinds = np.bincount(self.context, minlength=len(self.contexts))

    def ruled_out(self, shorter: Level) -> np.ndarray:
        """Per context, how often the next shorter one was followed by a byte that this one knows."""
        times, = _find(shorter.grams, self.grams & shorter.mask, shorter.times)
        return np.bincount(self.context, times, len(self.contexts))


def gram_costs(grams: np.ndarray, known: np.ndarray, short: np.ndarray, short_known: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's last byte after the others.

    ``grams`` has all grams that share ``SHORT`` bytes before the last with any of them, and
    ``short`` all that were seen anywhere, cut to ``SHORT`` bytes.
    """
    seen = known > 0
    levels = [Level(short, short_known, n) if n <= SHORT else Level(grams[seen], known[seen], n)
              for n in range(1, ORDER + 2)]
    cost, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    ruled, ruled_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for i in range(ORDER, -1, -1):
        level = levels[i]
        cut = grams & level.mask
        below = level.ruled_out(levels[i - 1]) if i else np.zeros(len(level.contexts))
        total, kinds, next_ruled = _find(level.contexts, cut >> 8, level.total, level.kinds, below)
        times, = _find(level.grams, cut, level.times)
        left, left_kinds = total - ruled, kinds - ruled_kinds
        usable = open_ & (left > 0)
        hit = usable & (times > 0)
        escaped = usable & ~hit
        cost[hit] += np.log10((2 * times[hit] - 1) / (2 * left[hit]))
        cost[escaped] += np.log10(left_kinds[escaped] / (2 * left[escaped]))
        open_ &= ~hit
        ruled, ruled_kinds = next_ruled, kinds
    cost[open_] -= np.log10(max(1, 256 - len(levels[0].grams)))
    return cost


def _score_grams(grams: DataFrame, dealt: int) -> DataFrame:
    """``gram``, ``cost`` and the ``part`` out of ``dealt`` for every (gram, known) row."""
    cut = F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    short = grams.where("known > 0").groupBy(cut.alias("gram")).agg(F.sum("known").alias("known")).toPandas()
    short_grams, short_known = short["gram"].to_numpy(np.int64), short["known"].to_numpy(np.int64)
    shared = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    parts = max(32, grams.count() // PART_GRAMS)

    def run(rows: pa.Table) -> pa.Table:
        costs = gram_costs(rows["gram"].to_numpy(), rows["known"].to_numpy(), short_grams, short_known)
        return pa.table({"part": pa.array(part_of(rows["gram"].to_numpy(), dealt)), "gram": rows["gram"],
                         "cost": pa.array(costs)})

    return grams.groupBy(F.pmod(F.xxhash64(shared), F.lit(parts))).applyInArrow(
        run, "part bigint, gram bigint, cost double")


def adapted(text: np.ndarray, costs: np.ndarray, times: np.ndarray, trust: float = TRUST) -> np.ndarray:
    """log10 probabilities of texts 0, 1, 2, ...

    Each row is a different item of one text: the text's number, the item's own log10 probability
    and how often the text has it.  The order of the items makes no difference to their chance, so
    what follows one context in a text is such a text of its own.
    """
    own, again = costs + np.log10(trust), times - 1
    before = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again) + 1
    repeats = np.log10(before + np.repeat(10 ** own, again))
    size = np.bincount(text, times).astype(np.int64)
    steps = np.concatenate(([0.0], np.cumsum(np.log10(np.arange(size.max(initial=0)) + trust))))
    return np.bincount(text, own) + np.bincount(np.repeat(text, again), repeats, len(size)) - steps[size]


def _split(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts, each with the number of its text; every text ends with ``END``."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.greater(pc.binary_length(words), 0)
    ends = pa.array([END] * len(texts), pa.binary())
    return (np.concatenate([text.filter(real).to_numpy(), np.arange(len(texts))]).astype(np.int64),
            pa.concat_arrays([words.filter(real).cast(pa.binary()), ends]))


def _slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as bytes in slices of bounded size, each with the number of its first text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    plain = pc.binary_join(words, " ").cast(pa.binary())
    size = np.cumsum(pc.binary_length(plain).to_numpy(zero_copy_only=False).astype(np.int64) + _TEXT_BYTES)
    edges = [0, *(np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1).tolist(), len(plain)]
    for start, end in zip(edges, edges[1:]):
        if start < end:
            yield start, plain[start:end].to_pylist()


def text_scores(texts: pa.Array | pa.ChunkedArray, grams: np.ndarray, costs: np.ndarray,
                trust: float = TRUST) -> np.ndarray:
    """log10 probability of each text.  ``grams`` holds all grams of the texts, sorted."""
    scores = np.zeros(len(texts))
    for start, part in _slices(texts):
        text, gram = list_grams(part)
        pairs, times = np.unique((text << _GRAM_BITS) | gram, return_counts=True)
        own = costs[np.searchsorted(grams, pairs & ((1 << _GRAM_BITS) - 1))]
        context = pairs >> 8
        new = np.diff(context, prepend=-1) != 0
        after = adapted(np.cumsum(new) - 1, own, times, trust)
        scores[start:start + len(part)] = np.bincount(context[new] >> (_GRAM_BITS - 8), after, len(part))
    return scores


def _summed(rows: pa.Table) -> pa.Table:
    return rows.group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different grams, sorted, and their sums."""
    grams = np.concatenate([g for g, _ in parts])
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    if not len(first):
        return grams, grams
    sums = np.add.reduceat(np.concatenate([n for _, n in parts])[order], first)
    return grams[first], sums


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability under add-one word frequencies, for comparison.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES) or 1
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            order, edges = by_part(b["chunk"].to_numpy())
            rows = b.take(pa.array(order))
            for start, end in zip(edges, edges[1:]):
                part = rows.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part["chunk"][:1], pa.array([packed_rows(part.select(["id", "text", "trains"]))], pa.binary())],
                    ["chunk", "texts"])

    placed = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), trains.alias("trains"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk")).mapInArrow(
        pack, "chunk int, texts binary")

    def list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.table({"word": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
        grams, recent = (np.empty(0, np.int64),) * 2, []
        for chunk, b in gathered(batches):  # a task has one chunk
            text, found = _split(b["text"])
            words = _summed(pa.concat_tables([words, _summed(pa.table(
                {"word": found, "n": b["trains"].cast(pa.int64()).take(pa.array(text))}))]))
            for learned in (True, False):
                for _, part in _slices(b["text"].filter(pc.equal(b["trains"], learned))):
                    gram, n = np.unique(list_grams(part)[1], return_counts=True)
                    recent.append((gram, n * learned))
                    if sum(len(g) for g, _ in recent) > BUFFER_GRAMS:
                        grams, recent = _merged([grams, *recent]), []
        grams = _merged([grams, *recent])
        words = words.combine_chunks()
        order, edges = by_part(np.fromiter(map(crc32, words["word"].to_pylist()), np.int64, words.num_rows) % chunks)
        counts = words["n"].to_numpy()[order].astype("<i8")
        texts = joined(pa.concat_arrays([pa.array([], pa.binary()), *words["word"].take(pa.array(order)).chunks]), edges)
        for start, end, text in zip(edges, edges[1:], texts):
            part = crc32(words["word"][order[start]].as_py()) % chunks
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk.as_py(), "part": part, "words": text.as_py(), "counts": compress(counts[start:end].tobytes())}], schema)
        order, edges = by_part(part_of(grams[0], chunks))
        gram, counts = grams[0][order], grams[1][order].astype("<i8")
        for start, end in zip(edges, edges[1:]):
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk.as_py(), "part": int(part_of(gram[start:start + 1], chunks)[0]),
                "grams": packed(gram[start:end]), "counts": compress(counts[start:end].tobytes())}], schema)

    schema = pa.schema([("chunk", pa.int32()), ("part", pa.int64()), ("words", pa.binary()), ("grams", pa.binary()),
                        ("counts", pa.binary())])
    listed_as = "chunk int, part bigint, words binary, grams binary, counts binary"
    folder = fresh_folder(spark, "words")
    placed.repartitionById(chunks, "chunk").mapInArrow(list_parts, listed_as).write.parquet(f"{folder}/listed")
    listed = spark.read.schema(listed_as).parquet(f"{folder}/listed")
    words, grams = listed.where("words is not null"), listed.where("grams is not null")

    def add_words(rows: pa.Table) -> pa.Table:
        found, edges = separated(rows["words"])
        found = found.dictionary_encode()
        ids = found.indices.to_numpy()
        seen = np.bincount(ids, numbers(rows["counts"], "<i8"))
        known, others = seen[ids].astype("<i8"), [0] * (rows.num_rows - 1)
        return pa.table({
            "chunk": rows["chunk"], "words": rows["words"],
            "known": pa.array([compress(known[a:b].tobytes()) for a, b in zip(edges, edges[1:])], pa.binary()),
            "tokens": pa.array([int(seen.sum()), *others]), "kinds": pa.array([int((seen > 0).sum()), *others])})

    known_as = "chunk int, words binary, known binary, tokens bigint, kinds bigint"
    words.select("part", "chunk", "words", "counts").groupBy("part").applyInArrow(
        add_words, known_as).write.parquet(f"{folder}/known")
    known = spark.read.schema(known_as).parquet(f"{folder}/known")
    learned = known.agg(F.sum("tokens"), F.sum("kinds")).first()
    tokens, kinds = learned[0] or 0, learned[1] or 0

    def add(rows: pa.Table) -> pa.Table:
        gram, n = _merged([(unpacked(g.as_py()), np.frombuffer(decompress(c.as_py()), "<i8"))
                           for g, c in zip(rows["grams"], rows["counts"])])
        return pa.table({"gram": pa.array(gram), "known": pa.array(n)})

    def price(rows: pa.Table, costs: pa.Table) -> pa.Table:
        order = np.argsort(costs["gram"].to_numpy())
        gram, cost = costs["gram"].to_numpy()[order], costs["cost"].to_numpy()[order]
        found = [compress(cost[np.searchsorted(gram, unpacked(g.as_py()))].astype("<f8").tobytes()) for g in rows["grams"]]
        return pa.table({"chunk": rows["chunk"], "grams": rows["grams"], "costs": pa.array(found, pa.binary())})

    grams.select("part", "grams", "counts").groupBy("part").applyInArrow(
        add, "gram bigint, known bigint").write.parquet(f"{folder}/grams")
    costs = _score_grams(spark.read.schema("gram bigint, known bigint").parquet(f"{folder}/grams"), chunks)
    priced = grams.select("part", "chunk", "grams").groupBy("part").cogroup(costs.groupBy("part")).applyInArrow(
        price, "chunk int, grams binary, costs binary")
    needed = known.select("chunk", "words", "known").unionByName(priced, allowMissingColumns=True)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        left = pa.concat_tables([unpacked_rows(t.as_py()) for t in left["texts"]])
        is_words = pc.is_valid(right["words"])
        rows, right = right.filter(pc.invert(is_words)), right.filter(is_words)
        gram = np.concatenate([np.empty(0, np.int64), *(unpacked(g.as_py()) for g in rows["grams"])])
        cost = numbers(rows["costs"], "<f8")
        listed = separated(right["words"])[0]
        seen = numbers(right["known"], "<i8")
        order = np.argsort(gram)
        gram, cost = gram[order], cost[order]
        text, words = _split(left["text"])
        ids = pc.index_in(words, listed).to_numpy()
        pairs, times = np.unique(text * max(1, len(listed)) + ids, return_counts=True)
        text, ids = np.divmod(pairs, max(1, len(listed)))
        known = seen[ids]
        base = np.log10((known + 1) / (tokens + kinds + 1))
        return pa.table({
            "id": left["id"], "n_tokens": pa.array(np.bincount(text, times).astype(np.int64)),
            "n_known": pa.array(np.bincount(text, times * (known > 0)).astype(np.int64)),
            "base_score": pa.array(np.bincount(text, times * base)),
            "score": pa.array(text_scores(left["text"], gram, cost))})

    scored = placed.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def score_report(docs: DataFrame) -> DataFrame:
    """All documents scored by a model of those not held out."""
    held_out = remainder("doc_id", 7) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

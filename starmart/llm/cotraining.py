"""Document quality by co-training two classifiers.

One classifier sees the text, the other what is known about the document: its source,
language and length.  Both learn from the labelled documents.  Then, in rounds, each labels the
unlabelled documents it is surest of, out of all there are, and the other learns from these as well.
Labelled documents held back from training calibrate both views and weigh them into
one probability, with which every document is scored.

At most ``MAX_LABELLED`` labelled documents, drawn by a hash of the id, are learned from; every round
looks through all unlabelled ones, and scoring covers every row.  Documents equal in text, source and
language are looked at once.  A NULL text is an empty one, a NULL source or language a value of its own.  An id labelled both ways counts by majority, good
at a tie.  When labels are missing or all alike, every document is good.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_LABELLED = 6_000
ROUNDS = 3
#: Good documents, and bad ones, that a view labels in each round at most.
SUREST = 300
#: A pseudo-label needs at least this probability.
SURE = 0.95
#: Documents below this probability are rejected.
KEEP = 0.5
_TEXT, _META = 512, 64


def text_view(text: str) -> np.ndarray:
    """Shape of a text and its hashed character n-grams."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    out = np.zeros(_TEXT + 8, np.float32)
    if not len(data):
        return out
    code = data.copy()
    code[1:] |= data[:-1] << 8
    code[2:] |= data[:-2] << 16
    hashed = (code * np.uint32(2654435761)) >> np.uint32(32 - _TEXT.bit_length() + 1)
    out[:_TEXT] = np.sqrt(np.bincount(hashed, minlength=_TEXT) / len(data))
    words, lines = text.split(), text.split("\n")
    kinds = np.bincount(_KINDS[data], minlength=4) / len(data)
    out[_TEXT:] = [*kinds, len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines),
                   np.log1p(len(words)) / 10, len(data) / max(1, len(words)) / 20]
    return out


#: Byte classes: other, capital, digit, punctuation.
_KINDS = np.array([1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if 33 <= c <= 126 and not chr(c).isalnum() else 0
                   for c in range(256)])


def meta_view(source: str | None, lang: str | None, chars: int) -> np.ndarray:
    out = np.zeros(_META + 17, np.float32)
    out[zlib.crc32(f"source {source}".encode()) % _META] = 1
    out[zlib.crc32(f"lang {lang}".encode()) % _META] += 1
    out[_META + min(16, int(chars).bit_length())] = 1
    return out


class Logistic:
    """Logistic regression with an L2 penalty, fitted by Newton steps."""

    def fit(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
        self.w = np.zeros(x.shape[1])
        for _ in range(12):
            p = _sigmoid(x @ self.w)
            slope = x.T @ (p - y) + penalty * self.w
            bend = (x.T * (p * (1 - p) + 1e-6)) @ x + penalty * np.eye(len(self.w))
            step = np.linalg.solve(bend, slope)
            self.w -= step
            if np.abs(step).max() < 1e-4:
                break
        return self

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.w[:-1] + self.w[-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class CoTrained:
    """Two classifiers and the weights that join them."""

    def fit(self, views: list[np.ndarray], labels: np.ndarray,
            surest: Callable[[list[Logistic]], list[tuple[list[np.ndarray], np.ndarray]]]) -> CoTrained:
        """Learn from labels of 1 (good) and 0 (bad), and from what ``surest`` finds.

        Given both classifiers, it returns for each of them the documents that it labels: their views and labels.
        """
        back = np.arange(len(labels)) % 5 == 0
        given = [[(v[~back], labels[~back])] for v in views]
        for turn in range(ROUNDS + 1):
            self.models = [Logistic().fit(*map(np.concatenate, zip(*g))) for g in given]
            if turn < ROUNDS:
                for i, (found, label) in enumerate(surest(self.models)):
                    given[1 - i].append((found[1 - i], label))
        self.join = Logistic().fit(self._margins([v[back] for v in views]), labels[back])
        return self

    def _margins(self, views: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.clip(m.margin(v), -15, 15) for m, v in zip(self.models, views)], axis=1)

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(self.join.margin(self._margins(views)))


def _inputs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def column(name: str) -> F.Column:
        return (F.col(name) if name in docs.columns else F.lit(None)).cast("string").alias(name)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), column("source"), column("lang"))


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts = [t.as_py() or "" for t in batch["text"]]
    meta = [meta_view(s, g, len(t)) for s, g, t in zip(batch["source"].to_pylist(), batch["lang"].to_pylist(), texts)]
    return [np.stack([text_view(t) for t in texts]), np.stack(meta)]


def _views_of(rows: DataFrame, key: str, wanted: set) -> tuple[list, list[np.ndarray]]:
    """Keys, ascending, and views of the rows that have one of the wanted keys; repeated keys count once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted)
        for batch in batches:
            at = []
            for i, k in enumerate(batch["key"].to_pylist()):
                if k in left:
                    left.remove(k)
                    at.append(i)
            if at:
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [part["key"], *(pa.array([r.tobytes() for r in v]) for v in _views(part))], ["key", "text", "meta"])

    named = rows.select(F.col(key).alias("key"), "text", "source", "lang")
    kind = named.schema["key"].dataType.simpleString()
    found = named.mapInArrow(run, f"key {kind}, text binary, meta binary").groupBy("key").agg(
        F.min(F.struct("text", "meta")).alias("v")).select("key", "v.*").toPandas().sort_values("key")
    widths = _TEXT + 8, _META + 17
    return found["key"].tolist(), [np.frombuffer(b"".join(found[c]), np.float32).reshape(-1, w)
                                   for c, w in zip(("text", "meta"), widths)]


def surest_documents(rows: DataFrame, models: list[Logistic], passed: set[str], taken: set[int], most: int = SUREST) -> DataFrame:
    """``view``, ``good`` and ``content`` of the ``most`` documents that each classifier is surest are good, and bad.

    ``passed`` holds ids and ``taken`` contents to leave out.  Tasks send at most ``most`` rows for each of
    the four lists; these are cut in two steps, so no task sees all of them.
    """
    least = np.log(SURE / (1 - SURE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {(view, good): {} for view in range(len(models)) for good in (0, 1)}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                contents = part["content"].to_pylist()
                fresh = np.array([i not in passed and c not in taken for i, c in zip(part["id"].to_pylist(), contents)])
                for view, (model, values) in enumerate(zip(models, _views(part))):
                    margin = model.margin(values)
                    for good in (0, 1):
                        sure = margin if good else -margin
                        own = best[view, good]
                        own.update((contents[i], float(sure[i])) for i in np.flatnonzero(fresh & (sure > least)))
                        if len(own) > most:
                            best[view, good] = dict(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:most])
        found = [(view, good, c, s) for (view, good), own in best.items() for c, s in own.items()]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate(
            (pa.int32(), pa.int32(), pa.int64(), pa.float64()))], ["view", "good", "content", "sure"])

    found = rows.mapInArrow(run, "view int, good int, content bigint, sure double").groupBy("view", "good", "content").agg(
        F.max("sure").alias("sure"))
    for part in ([F.pmod("content", F.lit(256))], []):
        place = F.row_number().over(Window.partitionBy("view", "good", *part).orderBy(F.desc("sure"), "content"))
        found = found.withColumn("place", place).where(F.col("place") <= most).drop("place")
    return found.drop("sure")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = MAX_LABELLED) -> CoTrained | None:
    """A classifier from the documents with a 0 or 1 in ``labels``; None if labels don't tell documents apart."""
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).cast("string").alias("id")).agg((F.avg(label_col) >= 0.5).cast("int").alias("label"))
    share = min(1.0, most / max(1, marks.count()))
    known = {r.id: r.label for r in marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 24)) < share * (1 << 24)).collect()}
    rows = _inputs(docs, id_col, text_col).withColumns(
        {"id": F.col("id").cast("string"), "content": F.xxhash64("text", "source", "lang")})
    ids, views = _views_of(rows, "id", set(known))
    marked = np.array([known[i] for i in ids])
    if min((marked == 0).sum(), (marked == 1).sum()) < 2:
        return None
    taken: set[int] = set()

    def surest(models: list[Logistic]) -> list[tuple[list[np.ndarray], np.ndarray]]:
        chosen = surest_documents(rows, models, set(known), taken).collect()
        taken.update(r.content for r in chosen)
        contents, found = _views_of(rows, "content", {r.content for r in chosen})
        place = {c: i for i, c in enumerate(contents)}
        own = [sorted((place[r.content], r.good) for r in chosen if r.view == view) for view in range(len(models))]
        return [([v[[i for i, _ in o]] if o else v[:0] for v in found], np.array([good for _, good in o])) for o in own]

    return CoTrained().fit(views, marked, surest)


def classify(docs: DataFrame, model: CoTrained | None, id_col: str = "doc_id", text_col: str = "text",
             keep: float = KEEP) -> DataFrame:
    """Per row its id, ``content`` (a hash of the text), ``quality`` (0 to 1) and ``kept``."""
    rows = _inputs(docs, id_col, text_col).withColumn("content", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                score = model.score(_views(part)) if model else np.ones(part.num_rows)
                yield pa.RecordBatch.from_arrays([part["id"], part["content"], pa.array(score), pa.array(score >= keep)],
                                                 ["id", "content", "quality", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, content bigint, quality double, kept boolean").withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, labels: DataFrame, keep: float = KEEP) -> DataFrame:
    """The documents that are not rejected."""
    model = train(docs, labels)
    if model is None:
        return docs
    source = docs.withColumns({c: F.col(c) for c in docs.columns})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array(model.score(_views(part)) >= keep))

    return source.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return classify(docs, train(docs, labels)).drop("content")

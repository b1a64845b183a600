"""Which language a text is in, told by a small convolutional network over its bytes.

Filters of several widths slide over windows of a fixed length.  Each keeps its highest
response in a window, and a softmax turns these into chances for the languages.  The
network is trained in numpy on windows of labelled documents.  Texts of any length are
read whole, window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.words import slices

# Bytes that are read together.
WINDOW = 256
# Bytes that the filters see at once, and the number of filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 32
# Labelled documents of each language that the network learns from, at most, and windows of each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 600, 3
EPOCHS, BATCH, RATE = 10, 64, 0.004
# Windows that are read at once, which keeps the responses in the processor's cache.
TOGETHER = 32
# The answer for texts without letters.
UNKNOWN = "und"

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows, the last filled up with zeros, and the number of windows of each text."""
    count = np.array([-(-len(text) // WINDOW) for text in texts], np.int64)
    filled = b"".join([text.translate(_LOWER).ljust(n * WINDOW, b"\0") for text, n in zip(texts, count.tolist())])
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), count


class ByteNetwork:
    """The network's weights, for a number of classes."""

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        wide = len(WIDTHS) * FILTERS
        # A filter's weight for each byte at each of its places.
        self.weights = {f"conv{w}": rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS}
        self.weights |= {"shift": np.zeros(wide, "f4"), "out": rng.normal(0, 0.1, (wide, classes)).astype("f4"),
                         "bias": np.zeros(classes, "f4")}
        self.pairs: dict[int, list[np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "pairs": {}}

    def _chances(self, highest: np.ndarray) -> np.ndarray:
        odds = np.maximum(highest, 0) @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def train(self, data: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> None:
        """Fit the weights to windows and their classes; equal input gives equal weights."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(data))
            for begin in range(0, len(data), BATCH):
                rows = order[begin:begin + BATCH]
                # Half of the windows are cut short, as short texts are judged too.
                length = np.where(rng.random(len(rows)) < 0.5, WINDOW, rng.integers(8, WINDOW, len(rows)))
                part = np.where(np.arange(WINDOW) < length[:, None], data[rows], 0)
                slopes = self._slopes(part, labels[rows])
                step += 1
                rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope * slope - square[name])
                    self.weights[name] -= rate * mean[name] / (np.sqrt(square[name]) + 1e-8)
        self.pairs = {}

    def _slopes(self, part: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the loss over some windows changes with each weight."""
        highest, places = [], []
        for w in WIDTHS:
            found = sum(self.weights[f"conv{w}"][j][part[:, j:WINDOW - w + 1 + j]] for j in range(w))
            places.append(found.argmax(axis=1))
            highest.append(np.take_along_axis(found, places[-1][:, None], axis=1)[:, 0])
        response = np.concatenate(highest, axis=1) + self.weights["shift"]
        wrong = self._chances(response)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        back = (wrong @ self.weights["out"].T) * (response > 0)
        slopes = {"out": np.maximum(response, 0).T @ wrong, "bias": wrong.sum(axis=0), "shift": back.sum(axis=0)}
        rows, filters = np.arange(len(part))[:, None], np.arange(FILTERS)
        for n, w in enumerate(WIDTHS):
            own = back[:, n * FILTERS:(n + 1) * FILTERS].ravel()
            slopes[f"conv{w}"] = np.stack([
                np.bincount((part[rows, places[n] + j].astype(np.int64) * FILTERS + filters).ravel(), own, 256 * FILTERS)
                for j in range(w)]).reshape(w, 256, FILTERS).astype("f4")
        return slopes

    def chances(self, data: np.ndarray) -> np.ndarray:
        """Chance of every class for each window."""
        if not self.pairs:
            # Filters read two bytes at a time from tables of all pairs.
            for w in WIDTHS:
                places = [*self.weights[f"conv{w}"], np.zeros((256, FILTERS), "f4")]
                self.pairs[w] = [(places[j][:, None] + places[j + 1]).reshape(-1, FILTERS) for j in range(0, w, 2)]
        highest = np.zeros((len(data), len(WIDTHS) * FILTERS), "f4")
        for begin in range(0, len(data), TOGETHER):
            part = data[begin:begin + TOGETHER].astype(np.intp)
            # The byte after a window is taken for zero; only a filter's unused place sees it.
            pair = np.zeros_like(part)
            pair[:, :-1] = part[:, :-1] * 256 + part[:, 1:]
            pair[:, -1] = part[:, -1] * 256
            for n, w in enumerate(WIDTHS):
                found = None
                for j, table in enumerate(self.pairs[w]):
                    more = table.take(pair[:, 2 * j:WINDOW - w + 1 + 2 * j], axis=0)
                    found = more if found is None else np.add(found, more, out=found)
                found.max(axis=1, out=highest[begin:begin + TOGETHER, n * FILTERS:(n + 1) * FILTERS])
        return self._chances(highest + self.weights["shift"])


class LanguageModel:
    """Languages and the network that tells them apart."""

    def __init__(self, languages: list[str], network: ByteNetwork):
        self.languages, self.network = languages, network

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its chance for every text, which must not be empty."""
        data, count = windows(texts)
        logs = np.log(self.network.chances(data) + 1e-9)
        # Longer parts of a text say more.
        weight = (data != 0).sum(axis=1)
        first = np.cumsum(count) - count
        mean = np.add.reduceat(logs * weight[:, None], first) / np.maximum(np.add.reduceat(weight, first), 1)[:, None]
        chance = np.exp(mean - mean.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return best, chance[np.arange(len(best)), best]


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train_language_model(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Learn the languages in ``lang`` from up to ``documents`` texts of each, drawn by a hash of doc_id.

    Documents without lang or letters are left out; None if no others are there.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letters(F.col("text")))
    counts = known.groupBy("lang").count()
    # Somewhat more than wanted are drawn, so that there are enough almost always.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(1 << 40) * (documents + 5 * documents ** 0.5) / F.col("count")

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        """A few windows spread over every text."""
        out = []
        for text in texts.to_pylist():
            last = max(0, len(text) - WINDOW)
            out.append([text[at:at + WINDOW] for at in sorted({last * n // max(1, SAMPLE_WINDOWS - 1) for n in range(SAMPLE_WINDOWS)})])
        return pa.array(out, pa.list_(pa.binary()))

    sample = known.join(F.broadcast(counts), "lang").where(drawn).select(
        "lang", F.xxhash64("doc_id", "text").alias("order"), cut(F.col("text").cast("binary")).alias("parts")).collect()
    if not sample:
        return None
    languages = sorted({row["lang"] for row in sample})
    taken = dict.fromkeys(languages, 0)
    parts, labels = [], []
    for row in sorted(sample, key=lambda row: row["order"]):
        taken[row["lang"]] += 1
        if taken[row["lang"]] <= documents:
            parts += row["parts"]
            labels += [languages.index(row["lang"])] * len(row["parts"])
    network = ByteNetwork(len(languages))
    network.train(windows([bytes(part) for part in parts])[0], np.array(labels))
    return LanguageModel(languages, network)


def language(docs: DataFrame, text: Column, model: LanguageModel | None) -> Column:
    """Column (lang, score): a text's likeliest language and its chance, from 0 to 1.

    A text that is NULL or has no letters gives "und" and 0, and so does every text
    without a model.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return none
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for begin, end in slices(texts):
            part = pc.fill_null(texts[begin:end], b" ").to_pylist()
            best, chance = shared.value.judge([text or b" " for text in part])
            names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
            out.append(pa.StructArray.from_arrays([names, pa.array(chance.astype("f8"))], fields=list(_RESULT)))
        return pa.concat_arrays(out) if out else pa.array([], _RESULT)

    return F.when(has_letters(text), judge(text.cast("binary"))).otherwise(none)

"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length, padded with zero bytes. Filters of two, three and four bytes
slide over a window, each keeps its highest response, and a softmax layer turns these into probabilities. A
text gets the mean over all of its windows. The network is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
#: Filters by width in bytes.
FILTERS = {2: 8, 3: 12, 4: 12}
#: Training takes about this many labelled documents, chosen by the hash of their ids, and at most so many windows of each.
SAMPLE_DOCS = 4000
SAMPLE_WINDOWS = 3
EPOCHS = 12
UNKNOWN = "und"
_BATCH = 64


@dataclass
class Network:
    languages: list[str]
    filters: np.ndarray  # place in the filter, byte, filter
    weights: np.ndarray  # filter, language
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place: window, place, filter."""
        places = windows.shape[1] - len(self.filters) + 1
        out = np.take(self.filters[0], windows[:, :places], axis=0)
        for j in range(1, len(self.filters)):
            out += np.take(self.filters[j], windows[:, j:j + places], axis=0)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of every language for each window."""
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for i in range(0, len(windows), _BATCH):
            best = self.responses(windows[i:i + _BATCH]).max(axis=1)
            out[i:i + _BATCH] = softmax(np.maximum(best, 0) @ self.weights + self.bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut(text: str) -> np.ndarray:
    """All windows of a text's UTF-8 bytes, the last one padded."""
    data = text.encode("utf-8", "replace")
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 7) -> Network:
    """Fit the network with Adam; ``labels`` are places in ``languages``."""
    rng = np.random.default_rng(seed)
    width, n = max(FILTERS), sum(FILTERS.values())
    reach = np.concatenate([np.full(k, w) for w, k in FILTERS.items()])
    held = (np.arange(width)[:, None] < reach).astype(np.float32)[:, None, :]
    net = Network(languages, (rng.normal(0, 0.3, (width, 256, n)) * held).astype(np.float32),
                  rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    params = [net.filters, net.weights, net.bias]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), _BATCH):
            pick = order[i:i + _BATCH]
            x, rows = windows[pick], np.arange(len(pick))
            response = net.responses(x)
            at = response.argmax(axis=1)
            best = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
            hidden = np.maximum(best, 0)
            error = softmax(hidden @ net.weights + net.bias)
            error[rows, labels[pick]] -= 1
            error /= len(pick)
            back = (error @ net.weights.T) * (best > 0)
            slope = np.zeros_like(net.filters)
            for j in range(width):
                np.add.at(slope[j], (x[rows[:, None], at + j], np.arange(n)[None, :]), back)
            step += 1
            for p, g, m, v in zip(params, (slope * held, hidden.T @ error, error.sum(axis=0)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Network | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang); None if no row has text and label.

    The sample holds about ``sample_docs`` documents, chosen by the hash of their ids over the whole table,
    and up to three windows of each from anywhere in the text, some of them shortened, so that short texts
    are learnt too.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text <> ''").select("doc_id", "text", "lang")
    total = rows.count()
    if not total:
        return None
    share = min(1.0, 1.1 * sample_docs / total)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, lang in zip(batch["place"], batch["text"], batch["lang"]):
                rng = np.random.default_rng(int(doc))
                own = cut(text)
                for k in rng.permutation(len(own))[:SAMPLE_WINDOWS]:
                    window = own[k].copy()
                    if rng.random() < 0.3:
                        window[rng.integers(12, WINDOW):] = 0
                    out.append((int(doc), int(k), lang, window.tobytes()))
            yield pd.DataFrame(out, columns=["place", "k", "lang", "window"])

    sample = (rows.withColumn("place", place).where(F.col("place") < int(share * (1 << 30)) + 1)
              .select("place", "text", "lang").mapInPandas(windows, "place long, k int, lang string, window binary")
              .orderBy("place", "k", "window").limit(sample_docs * SAMPLE_WINDOWS).toPandas())
    languages = sorted(set(sample["lang"]))
    data = np.frombuffer(b"".join(map(bytes, sample["window"])), dtype=np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(np.array(languages, dtype=object), sample["lang"].to_numpy(dtype=object))
    return train_network(data, labels, languages)


def language(text: Column, net: Network | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for whole texts.

    Null texts and texts without a letter are ``und`` with score 0, as is everything without a network.
    """
    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for text in texts:
            if text is None:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            windows = cut(text)
            mean = np.zeros(len(net.languages))
            for i in range(0, len(windows), 4096):
                mean += net.probabilities(windows[i:i + 4096]).sum(axis=0, dtype=np.float64)
            mean /= len(windows)
            langs.append(net.languages[int(mean.argmax())])
            scores.append(float(min(1.0, mean.max())))
        return pd.DataFrame({"lang": langs, "score": scores})

    return predicted(F.when(text.rlike(r"\p{L}"), text))


def identify(docs: DataFrame, net: Network | None) -> DataFrame:
    """``docs`` with the struct of ``language`` in column ``_language``; one row for every input row."""
    return docs.withColumn("_language", language(F.col("text").cast("string"), net))

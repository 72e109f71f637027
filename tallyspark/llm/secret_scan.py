"""Secret scans: fixed patterns, and character Markov models that tell random strings from identifiers.

Two first-order Markov models give the probability of each character after the one before it: one for
random strings, one for ordinary identifiers. A string is reported when the mean log-likelihood ratio of
its steps exceeds a margin.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import id_and_text

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LEAST = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Characters of the Markov models; strings of this many or more of them are scored.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_CHARS = 20
RUN = r"[A-Za-z0-9+/_=-]{%d,}"
#: Characters of the identifiers, paths and words to learn from.
LEAST_LETTERS = 12
#: Part of each row of the models that is dealt evenly to all characters. A fixed count instead would weigh less
#: the larger the corpus is, and steps that were never seen would decide more and more.
EVEN_SHARE = 0.03
#: Mean log-likelihood ratio a step (in nats) from which a string counts as random.
MARGIN = 0.7


def _found(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches in code points; ``keep`` says per match whether it counts."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,good:boolean>>")
    good = keep if keep is not None else F.transform(hits, lambda _: F.lit(True))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["good"].alias("good"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(between.alias("before"), hits.alias("hit"), good.alias("good"))
    walked = F.aggregate(F.slice(pairs, F.lit(1), F.size(hits)),
                         F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]
    return F.when(F.size(hits) > 0, F.filter(walked, lambda s: s["good"])).otherwise(empty)


def pattern_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, by start and kind."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    return F.array_sort(F.concat(
        _found(text, ASSIGN, 0, F.transform(values, lambda v: F.length(v) >= ASSIGN_LEAST)),
        _found(text, ACCESS, 1), _found(text, HEX, 2)))


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings (``string``, ``random``) from all documents.

    Random ones are the values the fixed patterns find, and one made-up key a document: the base-64 form
    of a digest of its id. Ordinary ones are words, identifiers, slugs and paths of 12 or more characters.
    Their numbers stand alone or end a word; keys mostly have a letter right after a digit. One path a document
    is made up from its first words and a date, so that corpora without paths or numbers teach them too.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.base64(F.unhex(F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)))
    keys = F.concat(F.regexp_extract_all(text, F.lit(ACCESS), F.lit(0)),
                    F.regexp_extract_all(text, F.lit(HEX), F.lit(0)), F.array(digest))
    # not regexp_extract_all, which copies the text for every match
    words = F.filter(F.split(text, "[^A-Za-z0-9+/_-]+"), lambda w: (F.length(w) >= LEAST_LETTERS)
                     & w.rlike("[A-Za-z]") & ~w.rlike(f"[0-9][A-Za-z]|{ACCESS}|{HEX}"))
    own = F.split(F.substring(text, 1, 400), "[^A-Za-z]+")
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(F.xxhash64("doc_id"), F.lit(15000)).cast("int"))
    path = F.concat_ws("/", F.concat_ws("/", F.slice(own, 1, 3)), F.date_format(day, "yyyy/MM/dd"),
                       F.concat_ws("-", F.slice(own, 4, 3)), F.concat_ws("_", F.slice(own, 7, 3)))
    words = F.concat(words, F.array(path))
    both = F.concat(F.transform(keys, lambda k: F.struct(k.alias("string"), F.lit(True).alias("random"))),
                    F.transform(words, lambda w: F.struct(w.alias("string"), F.lit(False).alias("random"))))
    return docs.select(F.explode(both).alias("s")).select("s.string", "s.random")


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of each step, row by row of ``ALPHABET``, from labelled strings.

    All strings are counted. What reaches the driver is one count a label and pair of characters.
    """
    steps = labelled.select("random", F.explode(F.when(
        F.length("string") > 1, F.transform(F.sequence(F.lit(1), F.length("string") - 1),
                                            lambda i: F.substring(F.col("string"), i, F.lit(2))))).alias("step"))
    counts = {(r["random"], r["step"]): r["count"] for r in steps.groupBy("random", "step").count().collect()}
    table = []
    for a in ALPHABET:
        totals = {label: sum(counts.get((label, a + b), 0) for b in ALPHABET) for label in (True, False)}
        for b in ALPHABET:
            p, q = ((1 - EVEN_SHARE) * counts.get((label, a + b), 0) / totals[label] + EVEN_SHARE / len(ALPHABET)
                    if totals[label] else 1 / len(ALPHABET) for label in (True, False))
            table.append(math.log(p / q))
    return table


def likelihood_ratio(string: Column, table: list[float]) -> Column:
    """Mean log-likelihood ratio of the steps of ``string``, whose characters are all in ``ALPHABET``."""
    # one text literal, which Spark turns into one array constant when it plans the query
    ratios = F.split(F.lit(",".join(f"{x:.6g}" for x in table)), ",").cast("array<double>")

    def place(i: Column) -> Column:
        return F.position(F.substring(string, i, F.lit(1)), F.lit(ALPHABET)) - 1

    steps = F.length(string) - 1
    total = F.aggregate(F.sequence(F.lit(1), steps), F.lit(0.0),
                        lambda s, i: s + F.element_at(ratios, place(i) * len(ALPHABET) + place(i + 1) + 1))
    return total / steps


def add_spans(docs: DataFrame, table: list[float], margin: float = MARGIN) -> DataFrame:
    """``docs`` with the secrets of ``text`` in ``_base`` and ``_spans``.

    ``_base`` holds what the fixed patterns find. ``_spans`` adds strings of 20 or more characters that the
    models call random and that touch no base span. A span has ``start``, ``end`` (code points, end
    exclusive) and ``kind``, a place in ``KINDS``. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    run = RUN % LEAST_CHARS
    odd = F.transform(F.regexp_extract_all(text, F.lit(run), F.lit(0)), lambda r: likelihood_ratio(r, table) > margin)
    based = docs.withColumns({"_base": pattern_spans(text), "_more": _found(text, run, 3, odd)})
    free = F.filter("_more", lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return based.withColumn("_spans", F.array_sort(F.concat("_base", free))).drop("_more")


def scan(docs: DataFrame, table: list[float], margin: float = MARGIN) -> DataFrame:
    """Secrets of every document: ``doc_id``, ``text``, ``base`` and ``spans`` (see ``add_spans``).

    Every input row gives one row; a null text counts as empty; other input columns are ignored.
    """
    return add_spans(id_and_text(docs).fillna("", ["text"]), table, margin).withColumnsRenamed(
        {"_base": "base", "_spans": "spans"})


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans give one mark."""
    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        new = F.when(s["start"] >= state["at"], F.concat(kept, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["text"], new).alias("text"))

    state = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))

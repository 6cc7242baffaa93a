"""Language of texts by Bayesian fusion of all that speaks for one.

Four kinds of evidence are combined: how likely the text is in each language, by
counts of byte triples; the language that the markup or metadata declares; and,
as the prior, what else comes from the same host, smoothed towards what comes
from its address suffix, and that towards the whole corpus.

A text can also be in none of the languages. That is one more class, which stands
last wherever evidence is listed. Its triples are those of all rows, each language
taken for an equal share and the rows that declare none of them for another. A
text in one of the languages is likelier there than in the mixture; any other
text, with triples from everywhere, is likelier in the mixture. A close relative
of a language, such as Portuguese next to Spanish, may need its declaration to be told apart.

The triples are counted over all rows, by the language that each declares, and the
priors over all rows, weighted by what their texts say.

Defined cases: a null or empty text leaves the decision to the other evidence; a
declared two-letter code outside the languages speaks for none of them; any other unknown
or null declaration counts for nothing; null hosts and suffixes count as empty ones;
repeated rows each count; with no declared rows at all every language is equally
likely by text; a text with passages in several of the languages goes to the likeliest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.texts import LETTERS, annotate, free_name, slices
from shopledger.session import scratch_location

LANGUAGES = ("de", "en", "es", "fr")
BINS = 4096  # byte triples are counted by their hash
PASSAGE = 64  # triples that are taken to be in one language
NUMBERS = re.compile(rb"[^ ]*[0-9][^ ]*")  # numbers, keys and the like are in no language

# Neighbouring triples say much the same, so a text counts as this many independent ones at most.
TEXT_WEIGHT = 12.0
DECLARED_RIGHT = 0.9  # how often a declared language is taken to be right
PRIOR_ROWS = 20.0  # rows that a suffix weighs against a host's own, and the corpus against a suffix's
SURE = 0.5  # below this probability a text is left without a language


def triples(text: bytes) -> np.ndarray:
    """Hashes of the byte triples of a text's words."""
    b = np.frombuffer(b" " + b" ".join(NUMBERS.sub(b"", text.translate(LETTERS)).split()) + b" ", "u1").astype("u4")
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 2654435761 >> 20) % BINS if len(b) > 2 else b[:0]


def count_triples(rows: DataFrame, declared: str, text: str, languages: tuple[str, ...] = LANGUAGES) -> np.ndarray:
    """Triples by declared language and bin, last those of rows that declare none of the languages; each task adds up its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages) + 1, BINS), "i8")
        for batch in batches:
            for part in slices(batch, 1):
                for k, t in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    total[k] += np.bincount(triples(t), minlength=BINS)
        k, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(k.astype("i4")), pa.array(b.astype("i4")), pa.array(total[k, b])], ["k", "b", "n"])

    place = F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.col(declared)), F.lit(0))
    k = F.when(place > 0, place - 1).otherwise(len(languages)).cast("int")
    counted = rows.select(k.alias("k"), F.col(text).alias("t")).where("t IS NOT NULL").mapInArrow(count, "k int, b int, n long")
    total = np.zeros((len(languages) + 1, BINS), "i8")
    for k, b, n in counted.groupBy("k", "b").agg(F.sum("n")).collect():  # (languages + 1) x bins rows at most
        total[k, b] = n
    return total


def text_table(counts: np.ndarray) -> np.ndarray:
    """Log likelihood of each triple in each language, and last in none of them."""
    likely = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    return np.log(np.vstack([likely[:-1], likely.mean(axis=0)])).T.astype("f4")


def by_text(text: bytes, table: np.ndarray) -> np.ndarray:
    """Probability of each language, and last of none of them, by the text alone."""
    found = triples(text)
    if not len(found):
        return np.full(table.shape[1], 1 / table.shape[1])
    passages = np.add.reduceat(table[found], np.arange(0, len(found), PASSAGE), axis=0, dtype="f8")
    score = passages.sum(axis=0)
    # The mixture also suits a text in several of the languages. So it has to beat the best language of each passage.
    score[-1] += score[:-1].max() - passages[:, :-1].max(axis=1).sum()
    score *= min(1.0, TEXT_WEIGHT / len(found))
    p = np.exp(score - score.max())
    return p / p.sum()


def host_priors(evidence: DataFrame, host: str, suffix: str, shares: str, n: int) -> DataFrame:
    """Share of each language per suffix and host, as ``prior``.

    Rows are first added up per host, so a host with a third of all rows is one
    sum; suffixes and the corpus are sums of those.
    """
    sums = [F.sum(F.col(shares)[i]).alias(f"n{i}") for i in range(n)]
    hosts = evidence.groupBy(F.col(suffix).alias("suffix"), F.col(host).alias("host")).agg(*sums)
    again = [F.sum(f"n{i}").alias(f"s{i}") for i in range(n)]
    suffixes = hosts.groupBy(F.col("suffix").alias("of")).agg(*again)
    corpus = suffixes.agg(*[F.sum(f"s{i}") for i in range(n)]).first()
    total = sum(x or 0 for x in corpus)
    overall = [((x or 0) + 1) / (total + n) for x in corpus]

    def smoothed(own: str, above: list) -> list:
        mass = sum((F.col(f"{own}{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"{own}{i}") + PRIOR_ROWS * above[i]) / (mass + PRIOR_ROWS) for i in range(n)]
    by_suffix = suffixes.select("of", F.array(*smoothed("s", [F.lit(x) for x in overall])).alias("above"))
    joined = hosts.join(by_suffix, F.col("suffix") == F.col("of"))
    return joined.select("suffix", "host", F.array(*smoothed("n", [F.col("above")[i] for i in range(n)])).alias("prior"))


def add_text_evidence(rows: DataFrame, column: str, text: str = "text", declared: str = "declared",
                      languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Add ``column``, a struct of ``p``: what the text alone gives each language, and last none of them.

    All rows are read once to count their triples; scoring reads them a second time. Store the result before using it twice.
    """
    table = text_table(count_triples(rows, declared, text, languages))

    def start():
        return lambda texts: [pa.array([by_text(t, table).tolist() for t in texts], pa.list_(pa.float64()))]
    return annotate(rows, column, "p array<double>", start, text)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read from there, so that Spark neither repeats them nor guesses their size."""
    folder = scratch_location(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def fuse(scored: DataFrame, seen: str, column: str = "language", declared: str = "declared", host: str = "host",
         suffix: str = "suffix", languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Combine the text evidence in ``seen`` with all other evidence; ``column`` is added in its place, see :func:`add_language`."""
    n = len(languages) + 1
    h, s, prior, d = (free_name(scored, name) for name in ("host_key", "suffix_key", "prior", "by_declared"))
    keyed = scored.withColumns({h: F.coalesce(F.col(host), F.lit("")), s: F.coalesce(F.col(suffix), F.lit(""))})
    priors = stored(host_priors(keyed, h, s, f"{seen}.p", n), "host-priors").select(
        F.col("suffix").alias(s), F.col("host").alias(h), F.col("prior").alias(prior))

    said = F.col(declared).isin(*languages) | F.col(declared).rlike("^[a-z]{2}$")
    right = [F.col(declared) == code for code in languages]
    fused = keyed.join(priors, [s, h], "left").withColumn(d, F.array(*[
        F.when(said & is_it, F.lit(DECLARED_RIGHT)).when(said, F.lit((1 - DECLARED_RIGHT) / (n - 1))).otherwise(F.lit(1.0))
        for is_it in [*right, ~F.col(declared).isin(*languages)]]))
    weights = [F.greatest(F.col(f"{seen}.p")[i], F.lit(1e-30)) * F.col(prior)[i] * F.col(d)[i] for i in range(n)]
    best = F.array_max(F.array(*[F.struct(w.alias("w"), F.lit(code).alias("code")) for w, code in zip(weights, languages)]))
    probability = best["w"] / sum(weights[1:], weights[0])
    return fused.select(*[fused[f"`{c}`"] for c in scored.columns if c != seen], F.struct(
        best["code"].alias("language"), probability.alias("probability"), (probability >= SURE).alias("known"),
        F.col(f"{seen}.p").alias("by_text"), F.col(d).alias("by_declaration"), F.col(prior).alias("by_host")).alias(column))


def add_language(rows: DataFrame, column: str = "language", text: str = "text", declared: str = "declared", host: str = "host",
                 suffix: str = "suffix", languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Add ``column``: the most probable ``language``, its ``probability``, and ``known``, whether that is enough.

    ``known`` is false if the text is more likely in none of the languages. The column also holds what each kind
    of evidence gives every language, in the order of ``languages``, and last what it gives none of them.
    """
    seen = free_name(rows, "by_text")
    scored = stored(add_text_evidence(rows, seen, text, declared, languages), "scored-texts")
    return fuse(scored, seen, column, declared, host, suffix, languages)

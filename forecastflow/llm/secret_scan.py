"""Secret scans: known credential formats, and strings that look random.

Known formats are found by pattern. Beside them, every long run of encoding
characters is tested for randomness. Its encoding is inferred first (hex,
base32, base36 or base64; dashes may group the symbols of the first three), then
three tests ask whether its symbols could be independent uniform draws:
chi-squared uniformity over the alphabet, the number of runs above and below the
middle of the alphabet, and the correlation of neighbouring symbols. A run that
passes all three must also be unlike ordinary text, where some letters are
common and letters, digits and capitals rarely alternate. Ordinary text is x
times as likely under uniform draws with a probability of 1/x at most, and the
Benjamini-Hochberg rule over all runs of the document with an encoding bounds
the share of false discoveries. Short strings can't reach a small probability,
so length is taken into account.

Positions count code points; ends are exclusive. Null and empty texts have no
spans. Only rows themselves are read, so repeated rows get equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known formats in order of report: pattern, the group whose length counts, its least length.
KNOWN_FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
KINDS = (*KNOWN_FORMATS, "random")
ENCODED_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

# Inferred encodings: the form of the run and its alphabet.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f-]+|[0-9A-F-]+)$", "0123456789ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Za-z])([a-z2-7-]+|[A-Z2-7-]+)$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])([a-z0-9-]+|[A-Z0-9-]+)$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
)
# Ordinary strings, with probabilities rounded up: symbols among their kind, a change between letters
# and digits or from small letters to capitals, and a capital after another beside small letters.
ORDINARY_SYMBOLS = {symbol: share for symbols, share in (
    ("ETAOINSR", 0.09), ("HLDCUM", 0.04), ("GPBFVWYK", 0.02), ("JXQZ", 0.01), ("0123456789+/", 0.1)) for symbol in symbols}
ORDINARY_CHANGE = 0.03
ORDINARY_CAPITALS = 0.15
TEST_LIMIT = 3.3        # standard deviations at which a test of randomness fails, two-sided p = 0.001
FALSE_DISCOVERIES = 0.01


def located(text: Column, pattern: str, group: int, least: int) -> Column:
    """All matches of ``pattern`` as structs (start, end, value), dropping those whose group is too short.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.array().cast("array<struct<start:long,end:long,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(pair["part"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(none)


def evidence(run: Column) -> Column:
    """Bound on the probability that an ordinary string looks as random as ``run``.

    It is 1 where a test rules out randomness, and null for a run of no known encoding.
    """
    result = F.lit(None).cast("double")
    kinds = F.translate(run, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0" * 10 + "a" * 26 + "A" * 26)
    changes_of_kind = F.regexp_count(kinds, F.lit("[aA](?=0)|0(?=[aA])|a(?=A)"))
    capitals = F.regexp_count(kinds, F.lit("A(?=A)"))
    for form, alphabet in reversed(ENCODINGS):
        k = len(alphabet)
        value = F.translate(run, "-_", "+/") if k == 64 else F.translate(F.upper(run), "-", "")
        n = F.length(value).cast("double")
        counts = [n - F.length(F.replace(value, F.lit(symbol), F.lit(""))) for symbol in alphabet]
        chi2 = k / n * sum((c * c for c in counts[1:]), counts[0] * counts[0]) - n
        # Wilson-Hilferty: the cube root of a chi-squared value is nearly normal.
        spread = 2 / (9 * (k - 1))
        uniform = (F.pow(chi2 / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread ** 0.5

        halves = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k // 2))
        ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
        changes = sum((n - F.length(F.replace(halves, F.lit(pair), F.lit("")))) / 2 for pair in ("01", "10"))
        expected = 2 * ones * (n - ones) / n
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))

        places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))
        total = F.aggregate(places, F.lit(0.0), lambda a, x: a + x)
        squares = F.aggregate(places, F.lit(0.0), lambda a, x: a + x * x)
        products = F.aggregate(places, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("last")),
                               lambda a, x: F.struct((a["sum"] + a["last"] * x).alias("sum"), x.alias("last")),
                               lambda a: a["sum"])
        variance = F.greatest(squares - total * total / n, F.lit(1e-9))
        serial = (products - total * total / n) / variance * F.sqrt(n)

        logs = [count * math.log(k * ORDINARY_SYMBOLS[symbol.upper()]) for symbol, count in zip(alphabet, counts)]
        likelihood = sum(logs[1:], logs[0]) + changes_of_kind * math.log(ORDINARY_CHANGE)
        if k == 64:
            likelihood += capitals * math.log(ORDINARY_CAPITALS)
        ordinary = F.exp(F.least(likelihood, F.lit(0.0)))
        random = (uniform < TEST_LIMIT) & (F.abs(runs) < TEST_LIMIT) & (F.abs(serial) < TEST_LIMIT)
        result = F.when(run.rlike(form), F.when(random, ordinary).otherwise(1.0)).otherwise(result)
    return result


def discoveries(runs: Column) -> Column:
    """The runs that the Benjamini-Hochberg rule accepts, from structs (p, start, end)."""
    ordered, m = F.array_sort(runs), F.size(runs)
    passing = F.transform(ordered, lambda run, i: F.when(run["p"] <= FALSE_DISCOVERIES * (i + 1) / m, i + 1).otherwise(0))
    return F.slice(ordered, F.lit(1), F.coalesce(F.array_max(passing), F.lit(0)))


def secret_spans(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """``docs`` with a column ``name``: structs (start, kind, end) in order of start, then of ``KINDS``.

    ``kind`` is an index into ``KINDS``. Needs the column text; a column
    called ``name`` is replaced, all others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    span = lambda kind: lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    known = F.concat(*[F.transform(located(text, *rule), span(kind)) for kind, rule in enumerate(KNOWN_FORMATS.values())])
    columns = [c for c in docs.columns if c != name]
    found = docs.select(*columns, F.struct(known.alias("known"), located(text, ENCODED_RUN, 0, 20).alias("runs")).alias(name))
    known, runs = F.col(name)["known"], F.col(name)["runs"]
    new = F.filter(runs, lambda r: ~F.exists(known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    tested = found.withColumn(name, F.struct(known.alias("known"), F.when(F.size(runs) > 0, F.filter(F.transform(
        new, lambda r: F.struct(evidence(r["value"]).alias("p"), r["start"].alias("start"), r["end"].alias("end"))),
        lambda r: r["p"].isNotNull())).alias("runs")))
    random = F.when(F.size(runs) > 0, F.transform(discoveries(runs), span(len(KNOWN_FORMATS))))
    return tested.withColumn(name, F.array_sort(F.when(random.isNull(), known).otherwise(F.concat(known, random))))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mark)).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redacted_documents(docs: DataFrame) -> DataFrame:
    """All documents, with every secret in ``text`` replaced by a mark."""
    name = "secrets"
    while name in docs.columns:
        name += "_"
    found = secret_spans(docs, name)
    return found.select(*[redacted(F.col("text"), F.col(name)).alias(c) if c == "text" else F.col(c) for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in every document, as counts, a digest to compare scans by, and the spans themselves."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    return secret_spans(docs).select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(KNOWN_FORMATS)],
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] < len(KNOWN_FORMATS))), 256).alias("base_sha256"),
        joined(spans).alias("spans"))

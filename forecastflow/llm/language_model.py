"""Log-probabilities of documents under a recurrent language model trained on the corpus.

Words are lower-cased in A-Z and followed by one end token per document. Counts
cover every training document. The most frequent words have outputs of their
own in the recurrent model; any other word has the probability of a rare word
times its share of rare words. A smoothed unigram score comes beside it.

Training goes over the corpus once, in rounds, and every document is learned in
one of them. In each round, every partition improves the same model on its own
documents, and the models are averaged by the number of tokens they saw.
Copies of a text are spread over the rounds by their ids. Every document is
scored whole.

Counts of frequent words go to all tasks, as their number is fixed. Counts of
other words are joined to the documents that hold them.

A null or empty text has one token, its end. A document without an id counts
as a training document. Repeated rows count and are scored as often as they
occur. Without training documents every score is finite still.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastflow.llm.recurrent import RARE, RecurrentModel
from forecastflow.llm.storage import fold, most_frequent, stored

END = "\n"                    # stands for the end of a document; no word holds it
FREQUENT_WORDS = 1 << 17      # words whose counts every task holds
MAX_FREQUENT_LENGTH = 100     # longer words are never among them
TRAINING_ROUNDS = 4           # models are averaged after each; together they cover all documents
SMOOTHING = 0.1


def indexed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts, all words as indices into them, and how many words each text has."""
    texts = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    counts = pc.list_value_length(split).to_numpy().astype(np.int64)
    words = split.flatten()
    filled = pc.not_equal(words, "")
    if not pc.all(filled, min_count=0).as_py():      # an empty text is split into one empty word
        rows = np.repeat(np.arange(len(counts)), counts)[filled.to_numpy(zero_copy_only=False)]
        counts, words = np.bincount(rows, minlength=len(counts)), words.filter(filled)
    words = words.dictionary_encode()
    return words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy(), counts


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, with the number of texts at ``END``."""

    def counted(batches):
        for batch in batches:
            names, words, counts = indexed_words(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([*names, END], pa.string()), pa.array([*np.bincount(words, minlength=len(names)), len(counts)], pa.int64())],
                names=["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


class Vocabulary:
    """Counts of frequent words, and the sums that turn counts into probabilities."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.n, self.distinct = total
        short = counts.where((F.length("word") <= MAX_FREQUENT_LENGTH) & (F.col("word") != END))
        frequent = most_frequent(short, FREQUENT_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
        ends = counts.where(F.col("word") == END).first()
        self.place = {END: 0, **{word: i + 1 for i, word in enumerate(frequent["word"])}}
        self.counts = np.append(ends["n"] if ends else 0, frequent["n"].to_numpy(dtype=np.int64))
        own = self.counts[:RARE]
        self.rare = int(self.n - own.sum()), self.distinct - int(np.count_nonzero(own))

    def model_counts(self) -> np.ndarray:
        """Counts of the model's ids, with all rare words in one."""
        counts = np.zeros(RARE + 1)
        counts[:min(RARE, len(self.counts))] = self.counts[:RARE]
        counts[RARE] = self.rare[0]
        return counts + SMOOTHING

    def places(self, names: np.ndarray) -> np.ndarray:
        """Rank of every word, -1 for words that aren't frequent."""
        return np.fromiter((self.place.get(name, -1) for name in names), dtype=np.int64, count=len(names))


def documents_of(places: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Model ids of every document, with its end."""
    ids = np.where((places < 0) | (places >= RARE), RARE, places)
    ends = np.cumsum(counts)
    return np.split(np.insert(ids, ends, 0), (ends + np.arange(1, len(ends) + 1))[:-1]) if len(counts) else []


def averaged(models: DataFrame) -> np.ndarray | None:
    """Mean of model vectors weighted by tokens, summed in two steps so that no task holds many of them."""

    def add(batches):
        total, tokens = 0.0, 0
        for batch in batches:
            for vector, n in zip(batch["vector"], batch["tokens"].to_pylist()):
                total, tokens = total + np.frombuffer(vector.as_py(), dtype=np.float64), tokens + n
        if tokens:
            yield pa.RecordBatch.from_pydict({"vector": [total.tobytes()], "tokens": [tokens]})

    schema = "vector binary, tokens long"
    parts = math.isqrt(models.count()) + 1
    row = models.repartition(parts).mapInArrow(add, schema).repartition(1).mapInArrow(add, schema).first()
    return np.frombuffer(row["vector"], dtype=np.float64) / row["tokens"] if row else None


def trained(docs: DataFrame, vocabulary: Vocabulary, rounds: int = TRAINING_ROUNDS) -> RecurrentModel:
    """A model that has learned from every document (doc_id, text), each in one of the rounds."""
    model = RecurrentModel.untrained(vocabulary.model_counts())
    for number in range(rounds):
        start, words = model.vector, docs.sparkSession.sparkContext.broadcast(vocabulary)

        def learn(batches, start=start, words=words):
            own, tokens = RecurrentModel(start), 0
            for batch in batches:
                names, at, counts = indexed_words(batch["text"])
                own.run(documents_of(words.value.places(names)[at], counts), learn=True)
                tokens += int(counts.sum()) + len(counts)
            if own.seen:
                own.step()      # with the tokens left since the last one
            if tokens:
                yield pa.RecordBatch.from_pydict({"vector": [(own.vector.astype(np.float64) * tokens).tobytes()], "tokens": [tokens]})

        chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == number).select("text")
        mean = averaged(stored(chosen.mapInArrow(learn, "vector binary, tokens long"), "language-models"))
        if mean is not None:
            model = RecurrentModel(mean)
    return model


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of ``docs`` (doc_id, text, held_out) by a model of the documents in ``training`` (doc_id, text).

    Columns: doc_id, held_out, n_tokens, n_known (tokens that occur in
    training), train_tokens, and the base-10 log-probabilities base_score
    (unigram) and score (recurrent model).
    """
    counts = stored(word_counts(training), "word-counts")
    vocabulary = Vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, trained(training, vocabulary).vector))

    def score(batches):
        vocabulary, vector = shared.value
        model, row = RecurrentModel(vector), TaskContext.get().partitionId() << 36
        logs = np.log10(np.append(vocabulary.counts, 1 - SMOOTHING) + SMOOTHING)     # place -1: nothing yet
        for batch in batches:
            names, at, counts = indexed_words(batch["text"])
            places = vocabulary.places(names)[at]
            joined, ends = places < 0, np.cumsum(counts)
            sums = lambda values: np.diff(np.append(0.0, np.cumsum(values))[ends], prepend=0.0)
            rare = joined | (places >= RARE)
            recurrent = model.run(documents_of(places, counts)) / math.log(10)
            n = len(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), batch["doc_id"], batch["held_out"], pa.array(counts + 1),
                pa.array(sums(~joined).astype(np.int64) + (vocabulary.counts[0] > 0)), pa.array(sums(rare).astype(np.int64)),
                pa.array(sums(logs[places]) + logs[0]), pa.array(recurrent + sums(np.where(rare, logs[places], 0.0))),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums(joined))).astype(np.int32)), pa.array(names[at[joined]], pa.string())),
            ], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "n_rare", "logs", "score", "words"])
            row += n

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = stored(docs.select("doc_id", "text", "held_out").mapInArrow(
        score, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, n_rare long, logs double, score double, words array<string>"),
        "scored-documents")
    other = parts.select("row", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("other"), F.count("n").alias("known"))
    smoothed = lambda n, distinct: math.log10(n + SMOOTHING * (distinct + 1))
    rest = F.coalesce("other", F.lit(0.0))
    return parts.drop("words").join(other, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n).cast("long").alias("train_tokens"),
        (F.col("logs") + rest - F.col("n_tokens") * smoothed(vocabulary.n, vocabulary.distinct)).alias("base_score"),
        (F.col("score") + rest - F.col("n_rare") * smoothed(*vocabulary.rare)).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is in its corpus, with a tenth held out of training to compare with."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.coalesce(fold(F.col("doc_id"), 10) == 0, F.lit(False)))
    return scored(docs, docs.where(~F.col("held_out")))

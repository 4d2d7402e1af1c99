import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecastflow.llm import language_model, neighbours, packing, recurrent, simhash, wavelet
from forecastflow.llm.components import connected_components
from forecastflow.llm.tokens import default_tokenizer, encoder, token_ids


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    got = {row["node"]: row["root"] for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 300: 300, 301: 300}


def test_links_connect_all_fingerprints_within_three_bits(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(300)}
    for value in list(prints)[:150]:
        for _ in range(3):
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(value)
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    got = {row["node"]: row["root"] for row in connected_components(links).collect()}
    near = defaultdict(set)
    for a in signed:
        for b in signed:
            if a != b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                near[a].add(b)
    assert set(got) == set(near)
    for a, others in near.items():
        assert all(got[a] == got[b] for b in others)
    for root in set(got.values()):      # and nothing else: each component is reachable from its root
        reached, front = {root}, [root]
        while front:
            front = [b for a in front for b in near[a] if b not in reached and not reached.add(b)]
        assert reached == {node for node, of in got.items() if of == root}


def test_near_copies_leave_one_document(spark, odd_docs, no_docs):
    draw = random.Random(6)
    text = [f"w{draw.randrange(999)}" for _ in range(900)]
    copy = [*text[:450], "other", *text[451:]]
    rows = [(5, " ".join(text)), (3, " ".join(copy)), (9, "quite another text"), (3, " ".join(copy)), (7, " ".join(text).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(row["doc_id"] for row in simhash.one_per_group(docs).collect()) == [3, 9]
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(str(row["doc_id"]) for row in kept.collect()) == ["0", "4", "5", "7", "None"]
    assert simhash.one_per_group(no_docs).count() == 0
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab1.,' \n\té\xa0'"), max_size=20), max_size=8))
def test_pieces_give_the_tokenizers_ids(texts):
    path = default_tokenizer()
    expected = [encoder(path).tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts]
    assert [ids.tolist() for ids in token_ids(path, pa.array(texts, pa.string()), 7)] == expected


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=30))
def test_plan_places_every_document_once(counts):
    plan = packing.Plan(counts, 64)
    filled, placed = defaultdict(list), defaultdict(int)
    places = sorted(plan.places)
    for at, (length, first, sequence, offset) in enumerate(places):
        end = places[at + 1][1] if at + 1 < len(places) and places[at + 1][0] == length else counts[length]
        placed[length] += end - first
        for i in range(end - first):
            filled[sequence + i].append((offset, length))
    assert placed == counts and len(filled) == plan.n_sequences
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 64 and [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
    tokens = sum(length * n for length, n in counts.items())
    halves = sum(n for length, n in counts.items() if length > 32)      # no two of them fit together
    assert plan.n_sequences <= 1.5 * max(tokens / 64, halves) + 2


def test_packed_pieces_cover_all_tokens(spark, odd_docs, no_docs):
    path = default_tokenizer()
    rows = packing.packed(odd_docs, path, capacity=128).collect()
    lengths, sequences = defaultdict(list), defaultdict(int)
    for row in rows:
        lengths[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
        sequences[row["sequence_id"]] += row["length"]
    assert max(sequences.values()) <= 128 and lengths[0] == [(0, 0, 1)] and len(lengths[6]) == 2 and len(lengths[5]) == 1
    long = sorted(lengths[7])
    assert [p for p, _, _ in long] == list(range(len(long))) and all(n == 128 for _, _, n in long[1:])
    assert packing.packed(no_docs, path).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=300))
def test_wavelet_matrix(ids):
    ids = np.array(ids, dtype=np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.of(ids).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
    for token in {*ids[:5].tolist(), 3, 1 << 20}:
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.rank(token, len(ids)) == len(places) and matrix.rank(token, len(ids) // 2) == sum(p < len(ids) // 2 for p in places)
        assert [matrix.select(token, k) for k in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.select(token, len(places))


def test_token_files_give_documents_back(spark, odd_docs, no_docs):
    path = default_tokenizer()
    got = wavelet.read_shards(wavelet.write_shards(odd_docs, path, end_id=2)).orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    start = 0
    for row, doc in zip(got, rows, strict=True):
        ids = encoder(path).tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert tuple(row) == (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4")))
        start += len(ids)
    assert wavelet.read_shards(wavelet.write_shards(no_docs, path, end_id=2)).count() == 0


def test_recurrent_gradients():
    counts = np.random.default_rng(0).random(recurrent.RARE + 1) + 1
    model = recurrent.RecurrentModel.untrained(counts)
    model.vector += np.random.default_rng(1).normal(0, 0.1, len(model.vector)).astype(np.float32)
    document = [np.array([5, recurrent.RARE, 70, 9, 0])]
    model.run(document, learn=True)
    for name, gradient in model.named(model.gradient.copy()).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        weight, value = model.parameters[name], model.parameters[name][at]
        ends = []
        for step in (0.01, -0.01):
            weight[at] = value + step
            ends.append(-model.run(document)[0])
        weight[at] = value
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(gradient[at], rel=0.01)


def test_state_is_carried_over_windows():
    model = recurrent.RecurrentModel.untrained(np.ones(recurrent.RARE + 1))
    document = np.append(np.arange(1, 200), 0)
    whole = model.run([document, np.array([0]), document])
    assert whole[0] == pytest.approx(whole[2]) and whole[1] == pytest.approx(-np.log(recurrent.RARE + 1), rel=0.01)


def test_language_model_learns_order_and_counts_exactly(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)     # so that most counts are joined
    rows = [(i, " ".join(["One two three four five six"] * 20), i % 5 == 0) for i in range(200)] + [(900, "six one unseen", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {row["doc_id"]: row for row in language_model.scored(docs, docs.where("not held_out")).collect()}
    n, distinct = 160 * 121, 7
    part = lambda c: np.log10((c + 0.1) / (n + 0.1 * (distinct + 1)))
    assert got[900]["base_score"] == pytest.approx(2 * part(3200) + part(0) + part(160)) and got[900]["n_known"] == 3
    assert got[0]["train_tokens"] == n and got[0]["n_tokens"] == 121 and got[0]["base_score"] == pytest.approx(120 * part(3200) + part(160))
    odd = odd_docs.withColumn("held_out", F.lit(True))
    for training in (odd_docs, no_docs):
        scores = language_model.scored(odd, training).collect()
        assert len(scores) == 9 and all(np.isfinite(row["score"]) and np.isfinite(row["base_score"]) for row in scores)


def test_every_document_is_learned_and_copies_are_spread(spark, monkeypatch):
    learned, averaged = [], language_model.averaged

    def counted(models):
        learned.append(models.agg(F.sum("tokens")).first()[0])
        return averaged(models)

    monkeypatch.setattr(language_model, "averaged", counted)
    rows = [(i, "one text that many documents hold" if i % 2 else f"text number {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    language_model.trained(docs, language_model.Vocabulary(language_model.word_counts(docs)))
    assert sum(learned) == 200 * 7 + 200 * 4 and max(learned) < 0.4 * sum(learned)


def test_few_documents_are_learned_too(spark):
    docs = spark.createDataFrame([(i, "one two three four") for i in range(40)], "doc_id long, text string")
    vocabulary = language_model.Vocabulary(language_model.word_counts(docs))
    document = [np.array([vocabulary.place[word] for word in ("one", "two", "three", "four", language_model.END)])]
    untrained = recurrent.RecurrentModel.untrained(vocabulary.model_counts())
    assert language_model.trained(docs, vocabulary).run(document)[0] > untrained.run(document)[0] + 0.1


def test_neighbours_match_brute_force(spark):
    random_state = np.random.default_rng(3)
    vectors = random_state.normal(size=(900, 8)).astype(np.float32) * random_state.uniform(0.5, 2, (900, 1)).astype(np.float32)
    vectors[200:400] = vectors[0]                                # one very common vector
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [])]
    rows = [*enumerate(vectors.tolist()), *odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(dict)
    for row in neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=200).collect():
        got[row["query_id"]][row["rank"]] = (row["vec_id"], row["score"])
    hits = 0
    for query in range(0, 900, 20):
        scores = (vectors.astype(float) * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(900), -scores)).tolist() if i != query][:10]
        assert sorted(got[query]) == list(range(1, 11)) and all(s == pytest.approx(scores[i]) for i, s in got[query].values())
        hits += len({i for i, _ in got[query].values()} & set(best))
    assert len(got) == 45 and hits >= 0.95 * 450
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_one_token_is_read_from_part_of_a_file():
    ids = np.random.default_rng(1).zipf(1.3, 700_000).clip(max=50_000).astype(np.uint32)
    data, read = wavelet.WaveletMatrix.of(ids).to_bytes(), []
    file = wavelet.WaveletMatrix.opened(lambda start, size: read.append(size) or data[start:start + size])
    assert file.access(345_678) == ids[345_678] and sum(read) < len(data) / 2
    token = int(ids[345_678])
    assert file.rank(token, 600_000) == int((ids[:600_000] == token).sum()) and file.select(token, 5) == int(np.flatnonzero(ids == token)[5])

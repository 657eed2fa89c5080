"""Corpus operators on small made-up rows, against brute-force versions."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plansight.llm import (
    context_tree, decontamination, hamming_search, language, mixing, near_duplicates, quality, repeated_lines,
    sharding, surrogates,
)

WORDS = "river stone garden window market silver copper planet forest bridge candle engine harbor island jacket kettle".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts with nulls, ties, repeated rows and clashing columns."""
    rng = random.Random(1)
    base = prose(rng, 120)
    edited = base.replace(base.split()[60], "changed")
    rows = [(1, base, "en", "a"), (2, edited, "en", "a"), (3, base, None, None), (3, base, None, None), (4, prose(rng, 90), "en", "b"),
            (5, None, "en", "b"), (6, "", "fr", "b"), (None, prose(rng, 30), "fr", None), (7, "two words", None, "c"),
            (8, prose(rng, 30_000), "en", "c")]
    return spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "doc_id LONG, text STRING, lang STRING, source STRING, text_key STRING, key STRING")


def empty(docs):
    return docs.where("false")


def test_near_duplicates(odd_docs):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(odd_docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, None: None, 7: 7, 8: 8}
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 8]
    assert near_duplicates.near_duplicate_classes(empty(odd_docs)).count() == 0


def test_shards_are_a_permutation(spark, odd_docs):
    for n in (1, 2, 3, 1000, 4097):
        places = sharding.positions(np.arange(n), n, seed=3)
        assert sorted(places) == list(range(n))
        assert (sharding.numbers_at(places, n, seed=3) == np.arange(n)).all()
    rows = sharding.shard(odd_docs, 3).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(3)}
    assert slots == {0: [0, 1, 2, 3], 1: [0, 1, 2], 2: [0, 1, 2]}
    assert sharding.shard(empty(odd_docs), 3).count() == 0


def test_repeated_lines(spark):
    line = "This line stands in many documents, over and over."
    rows = [(i, f"{line.upper()} \nown {i}\n{line}") for i in range(5)] + [(None, line), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in
           repeated_lines.drop_repeated_lines(docs, repeated_lines.keep_bitmaps(docs)).collect()}
    assert got == {**{i: (f"own {i}", 2) for i in range(4)}, 4: (rows[4][1], 0), None: ("", 1), 9: ("", 0)}


def test_mix_meets_targets(spark, odd_docs):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "w " * rng.randrange(1, 60), "abcd"[min(i % 8, 3)]) for i in range(800)],
                                 "doc_id LONG, text STRING, source STRING")
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(r["text"].split())
    mixed = Counter()
    for r in mixing.mix_sources(docs).collect():
        mixed[r["source"]] += len(r["text"].split())
    weights, total = {"a": 1, "b": 2, "c": 3, "d": 1}, sum(sizes.values())
    want, left = {}, set(weights)
    while left:  # give each source its share; those above three times their size keep that
        share = (total - sum(want.values())) / sum(weights[s] for s in left)
        full = {s for s in left if share * weights[s] > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] for s in full} if full else {s: share * weights[s] for s in left}
        left = left - full if full else set()
    for s in weights:
        assert abs(mixed[s] - want[s]) <= 5
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(empty(odd_docs)).count() == 0


def test_nearest_codes_equal_all_distances(spark):
    rng = np.random.default_rng(0)
    codes = [rng.integers(0, 2, 64) for _ in range(300)] + [np.ones(64, int)] * 40
    rows = [(i, [float(b) - 0.5 for b in c]) for i, c in enumerate(codes)] + [(400, None), (401, [1.0])]
    table = hamming_search.sign_codes(spark.createDataFrame(rows, "vec_id LONG, v ARRAY<DOUBLE>"), "vec_id", "v", 64)
    got = {}
    for r in hamming_search.nearest_codes(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["distance"], r["neighbour_id"]))
    for q in range(0, 340, 20):
        all_ = sorted((int((codes[q] != c).sum()), i) for i, c in enumerate(codes) if i != q)
        assert got[q] == all_[:5]


def test_context_tree_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abracadabra"), (2, "abra"), (3, None)], "doc_id LONG, text STRING")
    data, offsets = np.frombuffer(b"abracadabraabra", np.uint8), np.array([0, 11, 15])
    (keys, _), = context_tree.sequences(data, offsets)
    context = int(keys[5]) >> 8
    seen = Counter(keys.tolist())
    rows = {**{context << 8 | b: 0 for b in range(256)}, **seen}
    names = np.array(list(rows))
    counts = np.array(list(rows.values()))
    top = context_tree.top_answers(context_tree.top_sums(names, counts))
    found = dict(zip(rows, context_tree.log_probabilities(names, counts, top)))
    assert math.isclose(sum(10 ** found[context << 8 | b] for b in range(256)), 1, rel_tol=1e-9)
    scores = {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert math.isclose(scores[1]["score"], sum(found[int(key)] for key in keys[:12]), rel_tol=1e-9)
    assert (scores[1]["n_tokens"], scores[3]["n_tokens"], scores[1]["train_tokens"]) == (2, 1, 4)


def test_context_tree_sequences_in_small_pieces(monkeypatch):
    """Each byte and end of a text once, wherever the texts are cut into pieces."""
    depth, texts = context_tree.DEPTH, ["Abcab", "", "x", "tail of a text"]
    edge, expected = bytes([context_tree.EDGE]), []
    for i, text in enumerate(texts):
        whole = edge * depth + text.lower().encode() + edge
        for at in range(depth, len(whole)):
            expected.append((int.from_bytes(whole[at - depth:at][::-1] + whole[at:at + 1]), i))
    data, offsets = context_tree.text_bytes(pa.array(texts))
    for piece in range(6, 60):
        monkeypatch.setattr(context_tree, "PIECE", piece)
        found = [pair for keys, text in context_tree.sequences(data, offsets) for pair in zip(keys.tolist(), text.tolist())]
        assert found == expected
        (_, keys, counts, _), _ = context_tree._chunk_items(data, offsets, np.ones(len(texts), np.int64), 3)
        assert keys.tolist() == sorted({k for k, _ in expected}) and counts.sum() == len(expected)


def test_context_tree_scores_odd_rows(odd_docs):
    rows = context_tree.score_texts(odd_docs, F.col("doc_id") < 7).collect()
    assert len(rows) == odd_docs.count() and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (5, 6)} == {1}
    assert len({r["score"] for r in rows if r["doc_id"] == 3}) == 1
    assert context_tree.score_texts(empty(odd_docs), F.lit(True)).count() == 0
    assert context_tree.score_texts(odd_docs, F.lit(False)).where("n_known > 0 OR train_tokens > 0").count() == 0


def test_benchmark_passages(spark, odd_docs):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (14, 30, 59)]
    docs = [(i, f"{prose(rng, 40)}\n{item.upper()}, {prose(rng, 9)}") for i, item in enumerate(items)] + [(7, prose(rng, 300)), (8, None)]
    docs = spark.createDataFrame(docs, "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id LONG, text STRING")
    got = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [7, 8]
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()


def test_surrogates_keep_kind_and_meaning(spark):
    # All persons, numbers and addresses here are made up.
    texts = ["Write to ann.lee@mail.example or +1 (212) 555-0187.", "Call 212-555-0187, card 4111 1111 1111 1111!",
             "Mary Stone met Иван Петров.", "Nothing here.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "secret").collect()}
    assert [got[i] for i in (3, 4, 5)] == texts[3:]
    digits = lambda s: "".join(c for c in s if c.isdigit())
    phone = digits(got[0].split(" or ")[1])
    assert phone[0] == "1" and phone[1:] == digits(got[1].split(",")[0]) != "2125550187"
    card = [int(c) for c in digits(got[1].split(",")[1])]
    assert len(card) == 16 and sum(card[-1::-2] + [d * 2 - 9 * (d > 4) for d in card[-2::-2]]) % 10 == 0
    woman, man = got[2][:-1].split(" met ")
    assert woman.split()[0] in surrogates.GIVEN_NAMES["latin", "f"] and man.split()[0] in surrogates.GIVEN_NAMES["cyrillic", "m"]
    assert "Stone" not in woman and "Петров" not in man


def test_credentials_are_replaced_however_they_are_written(spark):
    # All credentials are made up for this test.
    code = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    secrets = {f'so token = "{code}" ends': code, f'SO!! TOKEN = "{code.upper()}"!! ENDS': code.upper(),
               'password = "correct horse 7" ends': "correct horse 7", "api_key: k3yk3yk3y, ends": "k3yk3yk3y",
               '{"client-secret": "Ab12Cd34"} ends': "Ab12Cd34", "AWS_SECRET_ACCESS_KEY=wJal/rXUt+nF ends": "wJal/rXUt+nF",
               "mot de passe : soleil99 ends": "soleil99", "Пароль: секрет77 ends": "секрет77"}
    masked = "password: ******** and the token was lost"
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*secrets, masked])], "doc_id LONG, text STRING")
    got = [r["text"] for r in surrogates.replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    assert got.pop() == masked
    drawn = []
    for (text, secret), new in zip(secrets.items(), got):
        before, after = text.split(secret)
        assert new.startswith(before) and new.endswith(after) and len(new) == len(text), new
        assert secret not in new
        drawn.append(new[len(before):len(new) - len(after)])
    assert drawn[0] == drawn[1].lower() and int(drawn[0], 16)


def test_people_and_telephones_of_many_countries(spark):
    # All persons and numbers are made up for this test.
    people = ["Jennifer Smith", "JENNIFER SMITH", "Mr. |Smith", "Frau Dr. |Zelmira Vogt", "Jean-Pierre d'Arcy", "Pierre DUPONT", "José García López",
              "JOSE GARCIA LOPEZ", "John F. McDonald", "Ludwig van Berg", "Mme |Dupont", "Ольга Смирнова", "ΓΙΩΡΓΟΣ ΠΑΠΑΣ", "Γιώργος Παπάς"]
    numbers = ["+44 20 7946 0958", "020 7946 0958", "+33 1 23 45 67 89", "01 23 45 67 89", "+49 (0)30 1234567", "0034 912 345 678", "+442079460958"]
    docs = spark.createDataFrame([(i, f"so {t.replace('|', '')} went, 12 345 times") for i, t in enumerate(people + numbers)], "doc_id LONG, text STRING")
    got = [r["text"] for r in surrogates.replace_personal_data(docs, "secret").orderBy("doc_id").collect()]
    new = {}
    for old, text in zip(people + numbers, got):
        title, _, name = old.rpartition("|")
        assert text.startswith(f"so {title}") and text.endswith(" went, 12 345 times"), text
        new[old] = text[len(f"so {title}"):-len(" went, 12 345 times")]
        # A given name can be drawn again by chance, a family name or number not.
        assert name.split()[-1] not in new[old], (old, text)
    assert new["JENNIFER SMITH"] == new["Jennifer Smith"].upper() and new["JOSE GARCIA LOPEZ"] == new["José García López"].upper()
    assert new["Jennifer Smith"].split()[0] in surrogates.GIVEN_NAMES["latin", "f"]
    assert new["ΓΙΩΡΓΟΣ ΠΑΠΑΣ"].lower()[-6:-1] == new["Γιώργος Παπάς"].lower()[-6:-1]
    digits = lambda s: "".join(c for c in s if c.isdigit())
    assert digits(new[numbers[0]])[2:] == digits(new[numbers[1]])[1:] == digits(new[numbers[6]])[2:]
    assert digits(new[numbers[2]])[2:] == digits(new[numbers[3]])[1:]


def test_surrogates_never_run_out(spark, monkeypatch):
    # Made-up people, far more than there are names of the first length.
    monkeypatch.setattr(surrogates, "SYLLABLES", {script: ["ba", "ko"] for script in surrogates.SYLLABLES})
    monkeypatch.setattr(surrogates, "GIVEN_NAMES", {key: names[:1] for key, names in surrogates.GIVEN_NAMES.items()})
    people = spark.range(60).select(F.lit("person").alias("kind"), F.concat(F.lit("mary s"), "id").alias("value"))
    # All made-up secrets of one digit and signs.
    secrets = spark.range(10).select(F.lit("password").alias("kind"), F.concat(F.lit("*****"), "id").alias("value"))
    rows = surrogates.surrogate_table(people.union(secrets), "secret").collect()
    assert len(rows) == len({r["surrogate"] for r in rows}) == 70
    assert not {r["surrogate"] for r in rows} & {r["value"] for r in rows}
    draws = spark.range(1).select(*[surrogates._surrogate("secret", F.lit("internet_address"), F.lit("1.2.3.4"), n) for n in (0, 1, 8)]).first()
    assert draws[0].startswith("10.") and int(draws[1].split(".")[0]) >= 240 and draws[2].startswith("2001:db8:")


def test_languages_of_mixed_text(spark, odd_docs):
    # Made-up labelled sentences.
    english, french = "the house is on the hill and the road is long ", "la maison est sur une colline et elle est belle "
    model = language.learn(spark.createDataFrame([(english * 5, "en"), (french * 5, "fr"), (None, "de")], "text STRING, lang STRING"))
    docs = spark.createDataFrame([(1, english * 3 + french * 2), (2, "123 !"), (3, None)], "doc_id LONG, text STRING")
    got = {r["doc_id"]: r for r in language.label_spans(docs, model).collect()}
    assert [(s["language"], s["words"]) for s in got[1]["spans"]] == [("en", 33), ("fr", 20)]
    assert got[2]["language"] == got[3]["language"] == "und"
    assert language.label_spans(odd_docs, model).count() == odd_docs.count()


def test_quality_tells_good_from_bad(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40) if i % 3 else " ".join(w + "!!" for w in prose(rng, 40).split()), "s", None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, lang STRING")
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("good"))
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    right = sum((i in kept) == bool(i % 3) for i in range(400, 600))
    assert right >= 190
    assert quality.keep_good(docs, labels.where("false")).count() == 600


def test_words_of_long_texts_keep_features_of_their_own(spark):
    text = " ".join(f"word{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id LONG, text STRING")
    features = quality._views(docs, "doc_id", "text", ()).first()["words"].numNonzeros()
    assert features >= 0.95 * 20_000, features

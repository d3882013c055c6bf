"""The text operators against brute-force versions on small tables that the tests build, odd rows included.

All texts, addresses and conversations here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsekit.llm import decision_list, role_repair, rule_ensemble
from lapsekit.llm.decontamination import CodedDocuments, find_leaks, learn_search, without_leaks, words_of_items
from lapsekit.llm.language import identify_language
from lapsekit.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from lapsekit.llm.ngram_model import score_texts
from lapsekit.llm.packing import pack_documents
from lapsekit.llm.phrases import remove_repeated_passages
from lapsekit.llm.queries import page_verdicts
from lapsekit.llm.text_statistics import MEASURES, text_statistics
from lapsekit.llm.url_rules import host_rule, judge_urls, word_rule
from lapsekit.llm.word_blocks import split_words

SCHEMA = "doc_id long, text string, lang string, source string, block string, node string, n_words string"
WORDS = [f"w{i}" for i in range(400)]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts, first=0):
    """Documents with further columns whose names clash with those used inside the operators."""
    rows = [(first + i, x, "en" if i % 2 else "de", f"s{i % 3}", "x", "y", "z") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=3, n=40):
    rnd = random.Random(seed)
    prose = [" ".join(rnd.choices(WORDS, k=rnd.randint(20, 120))) for _ in range(n)]
    edited = [x.replace(" ", "\n", 1) + " end" for x in prose[:8]]
    return [*prose, *edited, *prose[:5], None, "", " \t\n", "one", "Ünï çødé ß", "a b a b a b a b", " ".join(prose[:20]) * 5]


def test_words_of_a_slice():
    texts = pa.array(["É A b", None, "ÇD e\tf", "last Ü"])
    assert split_words(texts.slice(2), lower=True).flat.to_pylist() == ["Çd", "e", "f", "last", "Ü"]


def test_statistics(spark):
    texts = [*odd_texts(), "A! b# c\nA! b# c\n\nd", "x y z x y z q"]
    for row in text_statistics(table(spark, texts), "text").collect():
        words = words_of(row["text"])
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, x in enumerate(zip(words, words[1:], words[2:])) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (row["text"] or "").split("\n") if words_of(x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_repeat_words"] == len(covered) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"] or ""))


def test_rules_and_scores_learn_junk(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(WORDS, k=80)) for _ in range(240)]
    texts = [x.replace(" ", "### ") if i % 3 == 0 else x for i, x in enumerate(texts)]
    stats = text_statistics(table(spark, texts), "doc_id").withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int")).checkpoint()
    taught, held_out = stats.where("doc_id % 4 != 0"), stats.where("doc_id % 4 = 0")
    passes = decision_list.verdict(decision_list.learn_decision_list(taught, MEASURES))
    score = rule_ensemble.learn_score(taught, MEASURES)
    right = held_out.where((passes == (F.col("quality") == 1)) & ((score >= 0.3) == (F.col("quality") == 1)))
    assert right.count() == held_out.count()
    assert decision_list.learn_decision_list(taught.where("quality = 1"), MEASURES) == []
    assert stats.select(rule_ensemble.learn_score(taught.limit(0), MEASURES).alias("x")).first()["x"] == 0.5


def test_near_duplicates(spark):
    texts = odd_texts()
    sets = [set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for w in (words_of((x or "").lower()) for x in texts)]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if x in (a, b) else x for x in root]
    docs = table(spark, texts)
    found = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_duplicate_groups(docs, 2, 0.8).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = one_of_each_group(docs.union(docs), 2, 0.8)
    assert kept.columns == docs.columns
    with_words = kept.where(F.col("text").rlike(r"\S"))
    assert sorted(x["doc_id"] for x in with_words.collect()) == [i for i, x in enumerate(root) if i == x and sets[i]]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_low_similarity(spark):
    pairs = [([f"a{i}x{k}" for k in range(60)], [f"a{i}x{k}" for k in range(28, 88)]) for i in range(60)]  # 32 of 88 words in common
    found = near_duplicate_groups(table(spark, [" ".join(x) for pair in pairs for x in pair]), 1, 0.35).collect()
    assert all(x["component_id"] == x["doc_id"] // 2 * 2 for x in found)
    with pytest.raises(ValueError):
        near_duplicate_groups(table(spark, ["a"]), 1, 0.01)


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_repeated_passages(spark, block_bytes):
    texts, size = odd_texts(), 13
    first = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), i)
    expected = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        expected[i] = (len(words), len(gone), " ".join(x for at, x in enumerate(words) if at not in gone))
    found = remove_repeated_passages(table(spark, texts), size, block_bytes=block_bytes).collect()
    assert {x["doc_id"]: (x["n_words"], x["n_removed"], x["kept"]) for x in found} == expected


def test_language_model(spark):
    texts = odd_texts()
    scores = {x["doc_id"]: x for x in score_texts(table(spark, texts), F.col("doc_id") % 10 != 0, block_bytes=3_000).collect()}
    tokens = [[*words_of((x or "").lower()), None] for x in texts]
    counts = Counter(t for i, x in enumerate(tokens) if i % 10 for t in x)
    total = sum(counts.values())
    for i, x in enumerate(tokens):
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in x)
        assert (scores[i]["n_tokens"], scores[i]["n_known"], scores[i]["train_tokens"]) == (len(x), sum(t in counts for t in x), total)
        assert scores[i]["base_score"] == pytest.approx(base) and scores[i]["score"] < 0
    copied = [i for i in range(48, 53) if i % 10]
    assert all(scores[i]["score"] > scores[i]["base_score"] for i in copied)


def test_languages_on_held_out_texts(spark):
    rnd = random.Random(5)
    makers = ("the and ing tion with", "der und ung schaft mit")
    texts = ["".join(rnd.choices(makers[i % 2].split(" ") + [" "], k=60)) for i in range(80)]
    langs = F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de")
    docs = table(spark, [*texts, None, "", "123 !"]).withColumn("lang", langs)
    found = {x["doc_id"]: x for x in identify_language(docs, F.col("doc_id") < 40).collect()}
    assert all(found[i]["lang_pred"] == ("de" if i % 2 else "en") for i in range(40, 80))
    assert all(found[i]["lang_pred"] == "und" for i in range(80, 83))


def test_leaks_also_reworded(spark):
    rnd = random.Random(9)
    items = [rnd.choices(WORDS, k=40) for _ in range(30)]
    other = [f"z{i}" for i in range(500)]
    texts, leaks = [None, "", "w1"], set()
    for i, item in enumerate(items):
        around = [rnd.choices(other + WORDS[:20], k=90) for _ in range(2)]
        changed = [rnd.choice(other) if i % 2 and k % 6 == 0 else x.upper() + "!" for k, x in enumerate(item)]
        leaks |= {(len(texts), i)}
        texts += [" ".join(around[0] + changed + around[1]), " ".join(rnd.choices(other + WORDS[:20], k=200))]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (99, None), (100, "")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in find_leaks(docs, benchmark).collect()}
    assert found <= leaks and len(found) >= 0.9 * len(leaks)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - len({x for x, _ in found})
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_that_keep_few_words_and_the_answer(spark):
    rnd = random.Random(12)
    often = [1 / (i + 1) for i in range(len(WORDS))]
    items = [rnd.choices(WORDS, often, k=40) for _ in range(200)]
    texts = []
    for item in items:
        kept = {*rnd.sample(range(34), 18), *range(34, 40)}
        changed = [x if k in kept else rnd.choices(WORDS, often)[0] for k, x in enumerate(item)]
        texts.append(" ".join(rnd.choices(WORDS, often, k=70) + changed + rnd.choices(WORDS, often, k=70)))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in find_leaks(table(spark, texts), benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= found


def test_leak_directions_come_from_all_documents(spark):
    words = [x for i in range(6) for x in WORDS[i:384:6]]  # in another order than in the item
    docs = spark.range(0, 20_000, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit(" ".join(words)).alias("text"))  # 37 MB
    item = [" ".join(WORDS)]
    search = learn_search(CodedDocuments(docs, words_of_items(item)), [0], item)
    place = {x: i for i, x in enumerate(search.vocabulary.to_pylist())}
    for at in range(0, len(words), 64):  # each word is in one of six passages, which the directions hold whole
        passage = search.projection[[place[x] for x in words[at : at + 64]]].sum(axis=0)
        assert np.linalg.norm(passage) == pytest.approx(np.sqrt(64) * np.log(6), rel=0.02)


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = odd_texts()
    pieces = pack_documents(table(spark, texts), path, length=64, window_sequences=4).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for x in pieces:
        documents[x["doc_id"]].append((x["start"], np.frombuffer(x["ids"], "<u4").tolist()))
        sequences[x["sequence_id"]].append((x["offset"], x["length"]))
    for i, text in enumerate(texts):
        assert [y for _, x in sorted(documents[i]) for y in x] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64


@pytest.mark.parametrize("mixture", [None, {"s7": 20.0}])
def test_packing_mixes_any_number_of_sources(spark, mixture):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(0, 2400, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("a b "), 20).alias("text"), F.concat(F.lit("s"), (F.col("id") / 4).cast("int")).alias("source")
    )
    pieces = pack_documents(docs, path, length=64, mixture=mixture, window_sequences=8).drop("ids").toPandas()
    assert pieces["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first().sum()
    for whole, place in (("doc_id", "start"), ("sequence_id", "offset")):  # without gaps and overlaps
        lengths = pieces.sort_values([whole, place]).groupby(whole)["length"]
        assert (lengths.cumsum() - pieces["length"] == pieces[place]).all()
    source, middle = pieces["doc_id"] // 4, pieces["sequence_id"].max() // 2
    early = pieces["length"].where(pieces["sequence_id"] < middle, 0).groupby(source).sum() / pieces["length"].groupby(source).sum()
    assert len(early) == 600 and early.drop(7).between(0.4, 0.6).all()
    assert early[7] == 1 if mixture else 0.4 < early[7] < 0.6


def test_url_rules(spark):
    rules = [host_rule("org/", "allow"), host_rule("example.org/en/1", "block"), word_rule("pills", "block")]
    urls = {
        "https://a.example.org/en/17?x": ("example.org/en/1", "block"), "http://EXAMPLE.org/en/2": ("org/", "allow"),
        "http://notexample.org/en/1": ("org/", "allow"), "http://cheap-pills.com/": (None, "block"), "http://org.com/x": (None, "allow"),
        "http://x.org": (None, "allow"), "no address": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, x, "p") for i, x in enumerate([*urls, *urls])], "page_id long, url string, place string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls) and all((x["rule"], x["verdict"]) == urls[x["url"]] for x in found)
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == 2 * len(urls)


def test_junk_hosts_of_every_category(spark, scratch):
    junk = {
        "sports-betting.example.net": "betting", "www.poker.example.com": "poker", "adult.example.com": "adult", "xxx-films.example.net": "xxx",
        "stats.doubleclick.net": "doubleclick", "ads.example.com": "ads", "canadian-pharmacy.example.com": "canadian-pharmacy",
        "cialis.example.net": "cialis", "payday-loans.example.com": "payday-loans",
    }
    fine = {"adult-education.example.com": "adult-education", "essex.example.com": None, "downloads.example.net": None, "race-track.example.com": None}
    urls = [(i, f"http://{x}/a") for i, x in enumerate([*junk, *fine])]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    found = {x["host"]: (x["word"], x["verdict"]) for x in page_verdicts(spark, scratch).collect()}
    assert found == {k: (v, "block") for k, v in junk.items()} | {k: (v, "allow") for k, v in fine.items()}


def _cheapest(roles, state=0):
    """Every way through, tried out."""
    if not roles:
        return 0
    return min(cost + _cheapest(roles[1:], to) for start, to, cost, *_ in role_repair.MOVES[roles[0]] if start == state)


def test_role_repair(spark, monkeypatch):
    rnd = random.Random(2)
    names = ["system", "User ", "assistant", None, "tool"]
    chats = {i: [rnd.choice(names) for _ in range(rnd.randint(1, 7))] for i in range(60)}
    chats[60] = [rnd.choice(names[:3]) for _ in range(400)]
    rows = [(i, t, role, f"text {t}") for i, roles in chats.items() for t, role in enumerate(roles)]
    turns = spark.createDataFrame(rows + rows[:30], "conv_id long, turn long, role string, text string")
    whole = role_repair.format_conversations(turns).collect()
    monkeypatch.setattr(role_repair, "PARTITION_BYTES", 300)  # the long conversation then spreads over many tasks
    spread = role_repair.format_conversations(turns).collect()
    for found in (whole, spread):
        cost, text = Counter(), defaultdict(str)
        for x in sorted(found, key=lambda x: (x["conv_id"], x["turn"])):
            cost[x["conv_id"]] += x["cost"]
            text[x["conv_id"]] += x["rendered"]
        assert len(found) == len(rows)
        for i in range(60):
            assert cost[i] == _cheapest([role_repair._number(x) for x in chats[i]])
        for rendered in text.values():
            order = re.findall(r"<\|(system|user|assistant)\|>", rendered)
            assert re.fullmatch("s?(ua)*u?", "".join(x[0] for x in order)) and rendered.count("<|end|>") == len(order)
    total = [sum(x["cost"] for x in found if x["conv_id"] == 60) for found in (whole, spread)]
    assert total[0] == total[1]
    assert role_repair.format_conversations(turns.limit(0)).count() == 0


def test_digest_of_an_empty_text_is_defined(spark):
    kept = remove_repeated_passages(table(spark, [None])).select(F.sha2("kept", 256).alias("digest")).first()
    assert kept["digest"] == hashlib.sha256(b"").hexdigest()

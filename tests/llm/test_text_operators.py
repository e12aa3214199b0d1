"""Each operator against a brute-force version, on rows made up for the tests."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobflow.llm import decontaminate, jaccard_join, language_id, language_model, packing, personal_data, queries, substring_dedup, suffix_dedup, top_k, toxicity
from jobflow.llm.suffixes import Suffixes
from jobflow.llm.words import BYTE_VALUES

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmno", k=RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, notes string, hashes string"


def prose(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def texts() -> dict:
    shared, base = prose(70), prose(120).split()
    out = {1: prose(100), 2: None, 3: "", 4: " \t\n ", 5: "één", 6: "a" * 900, 7: "ab " * 300, 8: prose(9000)}
    for i in range(10, 20):
        out[i] = f"{prose(30)} {shared} {prose(20)}"
    for i in range(20, 40):
        copy = list(base)
        for at in RNG.sample(range(120), RNG.choice([0, 0, 1, 3, 6])):
            copy[at] = "changed"
        out[i] = " ".join(copy)
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last two columns clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA).repartition(3).persist()


def test_repeated_passages_go_but_for_the_first(documents, texts):
    words = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for r in substring_dedup.remove_repeated_passages(documents).collect():
        own = words[r.doc_id]
        gone = {k + d for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < r.doc_id for d in range(50)}
        assert (r.n_words, r.n_removed, r.text) == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_repeated_strings_go_everywhere(documents, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(t[k : k + 200] for t in raw.values() for k in range(len(t) - 199))
    for r in suffix_dedup.remove_repeated_strings(documents).collect():
        own = raw[r.doc_id]
        gone = {k + d for k in range(len(own) - 199) if times[own[k : k + 200]] > 1 for d in range(200)}
        assert (r.n_removed, bytes(r.kept)) == (len(gone), bytes(b for k, b in enumerate(own) if k not in gone))


def test_a_passage_in_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    passage, twice = "".join(RNG.choices("pqrstuvwxyz", k=150)), prose(60)
    texts = {i: f"{prose(50)} {passage} {prose(50)}" for i in range(60)}
    texts |= {i: f"{prose(9)} {passage} {twice}" for i in range(60, 64)} | {64: f"{passage} {twice}" * 2, 65: texts[3], 66: texts[3]}
    find_repeats = suffix_dedup.find_repeats

    def bounded(length, parts):
        run = find_repeats(length, parts)

        def check(batches):
            batches, sizes = list(batches), Counter()
            for batch in batches:
                for seed, text in zip(batch.column("seed").to_pylist(), batch.column("text").to_pylist()):
                    sizes[seed] += len(text or b"")
            assert max(sizes.values(), default=0) <= 5000
            return run(iter(batches))

        return check

    monkeypatch.setattr(suffix_dedup, "find_repeats", bounded)
    monkeypatch.setattr(suffix_dedup, "SEED_BYTES", 5000, raising=False)
    documents = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    times = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    for r in suffix_dedup.remove_repeated_strings(documents).collect():
        own = texts[r.doc_id]
        gone = {k + d for k in range(len(own) - 199) if times[own[k : k + 200]] > 1 for d in range(200)}
        assert bytes(r.kept).decode() == "".join(c for k, c in enumerate(own) if k not in gone)


def test_suffix_order_is_byte_order_and_survives_hash_collisions(monkeypatch):
    raw = np.frombuffer(b"abracadabra" * 4 + b"banana" * 5, np.uint8)
    starts = np.arange(len(raw) - 11)
    cut = [raw[s : s + 12].tobytes() for s in starts]
    found = Suffixes(raw, starts, 12)
    assert [cut[i] for i in found.sort()] == sorted(cut)
    twice = [Counter(cut)[c] > 1 for c in cut]
    assert found.repeated().tolist() == twice
    monkeypatch.setitem(Suffixes.__init__.__globals__, "BYTE_VALUES", np.ones_like(BYTE_VALUES))
    assert Suffixes(raw, starts, 12).repeated().tolist() == twice


def test_near_copies_are_grouped_exactly(documents, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(60) for _ in range(4))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, d), (7, d), (3, f"{c} more"), (8, None), (8, "")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (7, d), (3, f"{c} more"), (8, None), (8, "")])


def random_sets() -> tuple[list[np.ndarray], np.ndarray, set]:
    """Sets of items, their sizes, and the pairs that share half of their items."""
    sets = [{*RNG.sample(range(40), RNG.randint(5, 30))} for _ in range(60)]
    pairs = {(i, j) for j in range(60) for i in range(j) if 2 * len(sets[i] & sets[j]) >= len(sets[i] | sets[j])}
    return [np.array(sorted(s), np.uint64) for s in sets], np.array([len(s) for s in sets]), pairs


def test_divide_skip_finds_all_pairs():
    sets, sizes, expected = random_sets()
    lists, numbers = jaccard_join.Lists(sets, sizes), np.arange(60)
    found = {(i, j) for i in range(60) for j in lists.partners(sets[i], int(sizes[i]), 50, numbers > i).tolist()}
    assert found == expected


@pytest.mark.parametrize("block_items", [50, 10**6])
def test_open_sets_are_tied_across_blocks(spark, monkeypatch, block_items):
    sets, sizes, expected = random_sets()
    group = [i - i % 2 for i in range(60)]
    monkeypatch.setattr(jaccard_join, "BLOCK_ITEMS", block_items)
    rows = [(i, group[i], int(sizes[i]), bytearray(s.tobytes())) for i, s in enumerate(sets)]
    links = jaccard_join.open_links(spark.createDataFrame(rows, "set long, group long, n_shingles long, items binary"), 50)
    found = {(min(r), max(r)) for r in links.collect()}
    assert found <= expected

    def tied(pairs: set) -> list[int]:
        least = list(group)
        for _ in range(60):
            for i, j in pairs | {(i, g) for i, g in enumerate(group)}:
                least[i] = least[j] = min(least[i], least[j])
        return least

    assert tied(found) == tied(expected)


def test_edited_items_are_found_and_clean_texts_are_not(spark):
    items = [prose(40) for _ in range(5)]
    edited = items[2][:50] + "zz" + items[2][52:120] + items[2][123:]
    rows = [(1, f"{prose(50)} {items[1].upper()} {prose(9)}"), (2, f"{prose(9)} {edited}"), (3, prose(300)), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    found = decontaminate.find_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(documents, benchmark).collect()) == [3, 4, 5]


def test_short_items_are_found_with_a_tenth_of_their_bytes_edited():
    texts = [prose(30)[:n].replace(" ", "x") for n in (16, 20, 30, 45, 79, 80, 120) for _ in range(20)]
    items, edited = decontaminate.Items([*range(len(texts))], texts), []
    for text in texts:
        copy = list(text)
        for at in RNG.sample(range(len(text)), len(text) // 10):
            copy[at] = RNG.choice(["", "#", copy[at] + "#"])
        edited.append(f"{prose(20)} {''.join(copy)} {prose(20)}".encode())
    found = {(text, item): edits for text, item, _, _, edits in items.find(edited)}
    assert all(found[i, i] <= len(text) // 10 for i, text in enumerate(texts))


def test_samples_of_walks_find_edited_items(monkeypatch):
    # Items with as many single-byte edits as allowed, made up for this test.
    for size in (12, 25, 50, 100, 200, 400):
        texts = [prose(150)[k : k + size].replace(" ", "x") for k in range(60)]
        edited = []
        for text in texts:
            copy = list(text)
            for at in RNG.sample(range(size), size // 10):
                copy[at] = RNG.choice(["", "#", copy[at] + "#"])
            edited.append(f"{prose(9)} {''.join(copy)} {prose(9)}".encode())
        items = decontaminate.Items([*range(60)], texts)
        found = {(text, item) for text, item, *_ in items.find(edited)}
        assert sum((i, i) in found for i in range(60)) >= 54
        with monkeypatch.context() as patch:
            sampled = decontaminate.sampled_keys
            patch.setattr(decontaminate, "sampled_keys", lambda *a: ~sampled(*a))
            assert not items.find(edited)


def test_items_of_a_few_bytes_stand_as_words():
    items = decontaminate.Items([1, 2, 3], ["a+b", "Ñu", " "])
    found = items.find([b"is a+b right", "ñu".encode(), b"a+bc", "ñus".encode(), b"", b"xa+b"])
    assert sorted(found) == [(0, 0, 3, 6, 0), (1, 1, 0, 3, 0)]


def test_personal_data_is_found_and_masked(spark):
    # Addresses, numbers and the key are made up for this test.
    rows = [(k, f"token = \"{'0a1b2c3d4e5f' * 2}{k:04x}\" word") for k in range(20)]
    rows += [(30, "é a.b@c.de, +1 (555) 123-4567 or 10.0.0.256 10.0.0.1"), (31, None), (32, "4111 1111 1111 1111")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(documents).select("doc_id", personal_data.span_list(F.col("spans")).alias("found")).collect()}
    assert found[30] == "email:2:10,phone:12:29,ip:44:52" and found[31] == "" and found[32] == "card:0:19"
    assert found[3] == "secret:9:37"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[30] == "é <email>, <phone> or 10.0.0.256 <ip>" and masked[31] is None


def test_language_model_counts_and_prefers_seen_pairs(spark, documents, texts):
    held_out = F.col("doc_id") % 5 == 0
    rows = {r.doc_id: r for r in language_model.score_texts(documents, held_out).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    count = Counter(w for i, own in words.items() if i % 5 for w in own)
    total = sum(count.values())
    for i, own in words.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(rows[i].base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own), rel_tol=1e-9)
    assert rows[25].score > rows[25].base_score


def test_languages_are_told_apart_on_held_out_texts(spark):
    kinds = {"xa": "aeioulmnr", "xb": "kzptschgd"}
    rows = [(i, " ".join("".join(RNG.choices(kinds[k], k=5)) for _ in range(30)), k) for i in range(80) for k in [("xa", "xb")[i % 2]]]
    documents = spark.createDataFrame([*rows, (90, None, "xa"), (91, "12 34", "xb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(documents, F.col("doc_id") % 4 == 2).collect()}
    assert found == {**{i: k for i, _, k in rows}, 90: "und", 91: "und"}


def test_texts_in_a_language_that_was_not_learned_are_marked(spark, scratch):
    kinds = {"xa": "aeioulmnr", "xb": "kzptschgd", None: "wyjqxvfb"}
    rows = [(i, " ".join("".join(RNG.choices(kinds[k], k=5)) for _ in range(30)), k) for i in range(90) for k in [("xa", "xb", None)[i % 3]]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    accepted = {r.doc_id: r.accepted for r in queries.language_id(spark, scratch).collect()}
    assert accepted == {i: k is not None for i, _, k in rows}


def test_toxic_texts_are_told_apart_on_held_out_texts():
    clean = [prose(80) for _ in range(400)]
    toxic = [f"{prose(40)} vile{RNG.choice('xyz')} {prose(40)}" for _ in range(400)]
    network = toxicity.train([t.encode() for t in clean[:300] + toxic[:300]], np.repeat([0.0, 1.0], 300))
    scores = network.score([t.encode() for t in clean[300:] + toxic[300:]]) >= 0.5
    assert scores[:100].mean() <= 0.05 and scores[100:].mean() >= 0.95
    assert 0 <= network.score([b""])[0] <= 1


def test_packed_pieces_give_back_all_tokens(documents, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(documents, path, size=256).collect()
    for i, t in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.tokens for p in own), np.uint32).tolist() == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN]
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0


def test_top_k_equals_brute_force_with_ties(spark):
    vectors = {i: [RNG.gauss(0, 1) for _ in range(8)] for i in range(60)} | {i: [0.5] * 8 for i in range(60, 70)}
    rows = [*vectors.items(), (100, None), (101, [1.0, None]), (102, [float("nan")] * 8)]
    found = top_k.nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 70, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        substring_dedup.remove_repeated_passages(none), suffix_dedup.remove_repeated_strings(none), jaccard_join.link_similar(none),
        decontaminate.find_items(none, no_items), personal_data.find_personal_data(none), language_model.score_texts(none, F.lit(False)),
        language_id.identify_languages(none, F.lit(False)), packing.pack_documents(none, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"),
        top_k.nearest_by_product(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)),
    ):
        assert found.count() == 0


def test_special_tokens_keep_their_case():
    encoder = packing.WordTokens(queries.word_tokenizer())
    for text in ("<|ENDOFTEXT|> <|endoftext|> Word word", "<|endoftext|> WORD"):
        assert encoder.encode([text.encode()])[0].tolist()[:-1] == encoder.tokenizer.encode(text, add_special_tokens=False).ids

"""Text operators against brute force on small rows, odd ones included. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from feedloom.llm import chat, mixing, packing, passages, quality, rules, simhash, suffixes, token_files
from feedloom.llm.tokens import WordTokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sample(seed: int, n: int = 120) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, runs of one word, nulls and odd characters."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "the", "of", "Ünï", "x y", "end."]) if draw.random() < 0.3 else f"w{draw.randrange(5000)}"
    text = lambda n: " ".join(word() for _ in range(n))
    passage, texts = text(60), [None, "", " \n\t", "a " * 200, "a " * 150 + "b", "-" * 300, "-" * 260 + "x", "ab " * 90]
    while len(texts) < n:
        kind, size = draw.random(), draw.randrange(1, 200)
        if kind < 0.2:
            texts.append(draw.choice(texts))
        elif kind < 0.4:
            words = (draw.choice(texts) or "one two").split(" ")
            words[draw.randrange(len(words))] = word()
            texts.append(" ".join(words))
        elif kind < 0.6:
            texts.append(f"{text(size)}\n{passage}\t{text(3)}")
        else:
            texts.append(text(size))
    return [(i, t, draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", None]), 1, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return sample(request.param)


def test_passages_match_brute_force(spark, rows):
    split = {row[0]: WORD.findall(row[1] or "") for row in rows}
    count = Counter(tuple(w[i : i + 35]) for w in split.values() for i in range(len(w) - 34))
    found = passages.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = split[row.doc_id]
        gone = {j for i in range(len(words) - 34) if count[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert WORD.findall(row.text or "") == [w for i, w in enumerate(words) if i not in gone]


def test_passages_across_many_blocks(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, DOCS)
    whole = {row.doc_id: row.n_removed for row in passages.without_repeats(docs).collect()}
    deal = passages.blocks.dealt_to_blocks
    monkeypatch.setattr(passages.blocks, "dealt_to_blocks", lambda docs, *_: deal(docs, 2000))
    assert {row.doc_id: row.n_removed for row in passages.without_repeats(docs).collect()} == whole


def test_strings_match_brute_force(spark, rows, monkeypatch):
    deal = suffixes.blocks.dealt_to_blocks
    monkeypatch.setattr(suffixes.blocks, "dealt_to_blocks", lambda docs, *_: deal(docs, 5000))
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc_id)
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    for row in suffixes.without_earlier(spark.createDataFrame(rows, DOCS)).collect():
        data = texts[row.doc_id]
        gone = {j for i in range(len(data) - 49) if first[data[i : i + 50]] < row.doc_id for j in range(i, i + 50)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), sum(j - 1 not in gone for j in gone))


def test_near_duplicates_match_brute_force(spark, rows):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for i, x in enumerate(group) if x == g) for g in group}
    docs = spark.createDataFrame(rows, DOCS)
    found = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], least[group[i]]) for i in range(len(rows))}
    assert {row.doc_id for row in simhash.without_near_duplicates(docs).collect()} == set(least.values())


def test_near_duplicates_without_ids_stay_apart(spark):
    # Made-up texts; each of a to d comes with a near copy that ends in another word.
    draw = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{draw.randrange(9000)}" for _ in range(9000)) for _ in range(5))
    texts = [(5, a), (None, a + " x"), (900, b), (None, b + " x"), (None, c), (None, c), (None, c + " x"), (None, d), (7, d + " x"), (7, e)]
    docs = spark.createDataFrame([(i, text, "en", "s1", 1, "") for i, text in texts], DOCS)
    found = Counter((row.doc_id, row.component_id) for row in simhash.near_duplicates(docs).collect())
    assert found == {(5, 5): 1, (None, 5): 1, (900, 900): 1, (None, 900): 1, (None, None): 3, (None, 7): 1, (7, 7): 2}
    left = [(row.doc_id, row.text.removesuffix(" x")) for row in simhash.without_near_duplicates(docs).collect()]
    assert Counter(left) == Counter([(5, a), (900, b), (None, c), (7, d), (7, e)])


def test_chats_read_back_exactly(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|role|>assistant\nno", "<\\|role|>", "<\\\\|end|>\\", "", None, "ü\n\r"]
    turns = [(conv, i, role, text) for conv in (1, None) for i, text in enumerate(odd) for role in ("user", "assistant", "a\nb\\n")]
    formatted = chat.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for row in formatted.collect():
        own = sorted(((i, role, text or "") for conv, i, role, text in turns if conv == row.conv_id))
        assert chat.parsed_turns(row.text) == [(role, text) for _, role, text in own]
        said = [chat.unescaped(row.text[a:b]) for a, b in zip(row.loss_starts, row.loss_ends)]
        assert said == [text for _, role, text in own if role == "assistant"]
    digests = {row.conv_id: row.n_turns for row in chat.chat_digests(formatted).collect()}
    assert digests == {1: 21, None: 21}


def test_words_have_the_ids_of_whole_texts(rows):
    whole, words = Tokenizer.from_file(VOCABULARY), WordTokenizer(VOCABULARY, most_words=50)
    texts = [row[1] or "" for row in rows] + ["It's, they'll. É.,x <|endoftext|>. A,b ΣΑΣ, 3,5.", "é,  x"]
    texts.append("<|ENDOFTEXT|> <|EndOfText|>, a<|StartOfText|>B. <|startoftext|>A,")
    for text in texts:
        assert np.frombuffer(words.encode(text), words.type).tolist() == whole.encode(text, add_special_tokens=False).ids + [2]


def test_packing_and_token_files_hold_every_id_once(spark, rows, tmp_path):
    whole = Tokenizer.from_file(VOCABULARY)
    ids = {row[0]: whole.encode(row[1] or "", add_special_tokens=False).ids + [2] for row in rows}
    docs = spark.createDataFrame(rows, DOCS)
    pieces = sorted(packing.packed_pieces(docs, VOCABULARY, 256).collect(), key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for piece in pieces:
        assert piece.sequence_id * 256 + piece.offset == place
        assert np.frombuffer(piece.ids, "<u4").tolist() == ids[piece.doc_id][piece.start : piece.start + piece.length]
        place += piece.length
    assert place == sum(map(len, ids.values()))
    packed = packing.sequences(packing.packed_pieces(docs, VOCABULARY, 256), 256).collect()
    assert {len(row.ids) for row in packed if row.n_tokens == 256} == {1024} and sum(row.n_tokens for row in packed) == place
    parts = token_files.write_token_files(docs, str(tmp_path), VOCABULARY)
    start = 0
    for row in sorted(token_files.read_token_files(spark, str(tmp_path), parts).collect()):
        own = np.array(ids[row.doc_id], "<u4")
        assert tuple(row)[1:] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "en", ["s1", "s2", "s3", None][i % 4], 1, "") for i in range(2000)] + [(9999, "", "en", "s1", 0, "")]
    plan = mixing.planned(spark.createDataFrame(rows, DOCS))
    mix = mixing.mixed(plan, 8)
    used = mixing.usage(plan, mix).toPandas()
    assert (used.taken <= 3 * used["size"]).all()
    target = dict(plan.select("source", "target").distinct().collect())
    taken = dict(mix.groupBy("source").sum("size").collect())
    assert len(taken) == 4 and all(abs(taken[source] / target[source] - 1) < 0.001 for source in target)
    shares = mix.groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(shares) == 8 and shares.max() < 1.5 * shares.min()
    assert sorted(mix.collect()) == sorted(mixing.mixed(plan, 8).collect())
    assert mixing.targets({"a": 10, "b": 90}, {"a": 3, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_mix_fills_the_room_that_a_long_document_leaves(spark):
    # Made-up texts: in each of 48 sources one document makes up a tenth of the words.
    rows = [(i, "w " * (20 + i * 7 % 41), "en", f"s{i % 48:02}", 1, "") for i in range(48 * 600)]
    rows += [(10**6 + i, "w " * 2700, "en", f"s{i:02}", 1, "") for i in range(48)]
    plan = mixing.planned(spark.createDataFrame(rows, DOCS))
    mix = mixing.mixed(plan, 8)
    taken = dict(mix.groupBy("source").sum("size").collect())
    target = dict(plan.select("source", "target").distinct().collect())
    assert max(abs(taken[source] / target[source] - 1) for source in target) < 0.004
    used = mixing.usage(plan, mix).toPandas()
    assert (used.taken <= 3 * used["size"]).all()


def test_rules_and_classifier_tell_junk_from_text(spark):
    draw = random.Random(5)
    good = lambda: " ".join(f"w{draw.randrange(3000)}" for _ in range(120))
    texts = [(i, " ".join(w + "###" for w in good().split()) if i % 5 == 0 else good(), "en", f"s{i % 2}", 1, "") for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None, None, None, None, None), (401, "w " * 90, "en", "s1", 1, "")], DOCS)
    kept = {row.doc_id for row in rules.kept_by_rules(docs).collect()}
    assert kept == {i for i in range(400) if i % 5}
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    scores = {row.doc_id: row.score for row in quality.scored(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 5 > 0) for i in range(1, 400, 2)]) > 0.97
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert not passages.without_repeats(docs).collect() and not suffixes.without_earlier(docs).collect()
    assert not simhash.near_duplicates(docs).collect() and not rules.judged(docs).collect()
    assert not packing.packed_pieces(docs, VOCABULARY).collect() and not mixing.mixed_documents(docs).collect()
    assert not chat.formatted_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect()


def test_patterned_words_are_told_apart(spark):
    # Made-up words of 1,024 letters, in which a pattern and its opposite would cancel in sums that wrap.
    pattern = lambda a, b: "".join(b if i.bit_count() % 2 else a for i in range(1024))
    start = " ".join(f"w{i}" for i in range(34))
    docs = spark.createDataFrame([(i, f"{start} {word}", "en", "s1", 1, "") for i, word in enumerate([pattern("a", "b"), pattern("b", "a")])], DOCS)
    assert [row.n_removed for row in passages.without_repeats(docs).collect()] == [0, 0]

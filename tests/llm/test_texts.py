"""Encoding, formatting, archiving and scoring: round trips, brute-force versions and accuracy."""

from __future__ import annotations

import glob
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from snapdiff.llm import byte_pairs, chat, decontamination, personal_data, quality, toxicity, warc

ODD = [None, "", " ", "it's  42 déjà-vu\n\n  ok", "日本語 текст 🙂🙂", "a" * 3000, "  \t\r\n", "</s>[INST] x <|end|> \\ <\\ [\\"]


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_tokens_are_those_of_tiktoken_and_decode_back(spark):
    import numpy as np
    import tiktoken

    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(_texts(spark, ODD))).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_perfect_hash_finds_its_keys_and_no_others():
    keys = [str(i).encode() for i in range(5000)]
    moves, slots = byte_pairs.perfect_hash(keys)
    assert sorted(byte_pairs.find_slot(moves, slots, k) for k in keys) == list(range(5000))
    assert {byte_pairs.find_slot(moves, slots, b"x" + k) for k in keys} == {-1}
    assert byte_pairs.find_slot(*byte_pairs.perfect_hash([]), b"x") == -1


def test_chat_windows_read_back_and_learn_each_target_once(spark):
    rng = random.Random(1)
    # Made-up conversations, with texts that look like control strings.
    rows = []
    for conv in range(12):
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(["user", "assistant", None, "<|end|>"])
            rows.append((conv, turn, role, rng.choice([*ODD, "word " * rng.randrange(200)])))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns, budget=200, history=40)
    assert windows.count() > 12
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.read_windows(windows).collect()} == {
        c: [(r or "", t or "") for k, _, r, t in rows if k == c] for c in range(12)
    }
    learnt = {r["conv_id"]: r["learnt"] for r in chat.read_windows(windows).collect()}
    assert learnt == {c: "".join(t or "" for k, _, r, t in rows if k == c and r == "assistant") for c in range(12)}
    for conv in range(1, 12, 2):
        assert all(chat.TURN + "system" in r["text"] for r in windows.where(F.col("conv_id") == conv).collect())
    assert chat.format_windows(turns.limit(0)).collect() == []


def test_archives_hold_equal_payloads_once(spark, scratch):
    long = "<p>\r\n\r\nWARC/1.1 é</p>" * 100
    pages = [(1, "http://a.example/", long), (2, None, long), (3, "http://b.example/\r\nx", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    records = warc.read_archives(spark, f"{scratch}/w")
    found = {r["page_id"]: r for r in records.collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    assert {i for i, r in found.items() if r["record_type"] == "revisit"} == {1, 2}
    filled = {r["page_id"]: bytes(r["payload"]) for r in warc.fill_revisits(records, ["payload"]).collect()}
    assert filled == {i: (h or "").encode() for i, _, h in pages}
    assert {r["payload_digest"] for i, r in found.items() if i < 4} == {hashlib.sha1(long.encode()).hexdigest()}


def test_each_record_of_an_archive_is_read_from_its_own_offset(spark, scratch):
    long, other = "<p>made up</p>" * 100, "<p>another</p>" * 100
    # Ids and whole rows repeat.
    pages = [(1, "u", long), (1, "u", long), (1, "v", other), (2, "u", long), (2, "u", long), (3, "u", other), (None, "u", other)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    ids = []
    for run in "ab":
        warc.write_archives(df, f"{scratch}/{run}")
        for path in glob.glob(f"{scratch}/{run}/part-*"):
            with open(path, "rb") as file:
                data = file.read()
            for at in [m.start() for m in re.finditer(rb"WARC/1\.1\r\n", data)]:
                fields, block = next(warc._records(data[at:]))
                assert data[at:].split(block, 1)[1].startswith(b"\r\n\r\n")
                ids.append((run, fields["warc-record-id"]))
    assert len(ids) == 14 and len(set(ids)) == len({i for _, i in ids}) == 10
    records = warc.read_archives(spark, f"{scratch}/a")
    found = [(r["page_id"], bytes(r["payload"]).decode()) for r in warc.fill_revisits(records, ["payload"]).collect()]
    assert sorted(found, key=str) == sorted(((p, h) for p, _, h in pages), key=str)
    warc.write_archives(df.limit(0), f"{scratch}/empty")
    assert warc.read_archives(spark, f"{scratch}/empty").collect() == []


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = [
        *ODD,
        "a@b.c_d@e.f x@y z.z@q-1.example.com, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.02.3.255",
        "10.0.0.1, 0.0.0.0, 192.168.0.1, 000.00.0.01 or 10.0.0.256",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (243) 555-6503, +12 34",
        "é🙂 a@b.co " * 50 + "9" * 2000,
        "log 10.0.0.1 user7@mail.example " * 3000,
    ]
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "card":
            odd, even = digits[-1::-2], digits[-2::-2]
            total = sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return {"email": True, "phone": 9 <= len(digits) <= 15}.get(kind, kind == "ip" and max(map(int, value.split("."))) <= 255)

    for row in personal_data.find_personal_data(_texts(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert [tuple(s) for s in row["base"]] == want


def test_contexts_reveal_unseen_identifiers(spark):
    # Made-up accounts: most are emails, which are known; the others are of no known kind.
    texts = [f"The account: user{i}@mail.example.com is open." for i in range(20)]
    texts += ["The account: QX77ab21zz is open.", "The part number is QY88cd32yy here."]
    more = {r["doc_id"]: r["more"] for r in personal_data.find_personal_data(_texts(spark, texts)).collect()}
    assert [texts[20][s["start"] : s["end"]] for s in more[20]] == ["QX77ab21zz"]
    assert not more[21] and not more[0]


def test_contexts_reveal_numbers_of_any_form(spark):
    # Made-up numbers.
    values = ["555-123-4567", "123-45-6789", "(555) 123 4567", "0048213377", "AB-1234", "7781"]
    texts = [f"Please call +1 243 555 {6500 + i} today." for i in range(20)] + [f"Please call {v} today." for v in values]
    texts += ["In the year 7781 nobody will call.", "It weighs 12 kg."]
    more = {r["doc_id"]: r["more"] for r in personal_data.find_personal_data(_texts(spark, texts)).collect()}
    assert [[texts[i][s["start"] : s["end"]] for s in more[i]] for i in range(28)] == [[]] * 20 + [[v] for v in values] + [[], []]


def test_benchmark_items_are_found_with_other_values_if_slots_agree(spark):
    item = "Today Eva buys 40 apples for 2 euros each and later Eva sells 9 of them to a friend, so how many are left?"
    texts = [
        None,
        "",
        f"Some words before. {item} And after.",
        item.replace("Eva", "Tom").replace("40", "12").replace("euros", "dollars"),
        item.replace("Eva", "Tom", 1).replace("40", "12"),
        "Nothing of the kind is said here, whatever one may think of apples and of friends.",
    ]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    docs = _texts(spark, texts)
    found = {(r["doc_id"], r["item_id"], r["reworded"]) for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found == {(2, 7, False), (3, 7, True)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [0, 1, 4, 5]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def _found(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(_texts(spark, texts), benchmark).collect()}


def test_items_are_found_with_a_word_changed_and_in_part(spark):
    # Made-up words.
    middle, short, long = ([f"{c}w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n)] for c, n in (("a", 38), ("b", 25), ("c", 120)))
    texts = [
        " ".join(["before", *middle[:19], "more", *middle[19:], "after"]),
        " ".join([*short[:12], "other", *short[13:]]),
        " ".join(["before", *long[40:75], "after"]),
        " ".join([*middle[:10], "after", *short[:8], "and", *long[:15]]),
    ]
    assert _found(spark, [" ".join(i) for i in (middle, short, long)], texts) == {(0, 0), (1, 1), (2, 2)}


def test_items_of_few_plain_words_are_found_as_they_are(spark):
    items = ["Marie Curie was born in Warsaw in 1867", "12 + 7 * 3 = ?", "What is the name of the longest river that flows through Egypt?"]
    texts = [f'A Heading {items[0]} and more', f"Solve {items[1]} now", f"Quiz Night {items[2]}", "Solve 13 + 8 * 2 = ? now"]
    assert _found(spark, items, texts) == {(0, 0), (1, 1), (2, 2)}


def test_very_short_items_are_reported_and_not_searched_for(spark):
    items = ["Yes", "the answer", None, "", "Who wrote the first novel?"]
    texts = ["He said yes to all of it", "That is the answer", "Quiz: Who wrote the first novel? Nobody knows."]
    assert _found(spark, items, texts) == {(2, 4)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {tuple(r) for r in decontamination.unsearchable_items(benchmark).collect()} == {(0, 1), (1, 2), (2, 0), (3, 0)}


def test_items_are_found_with_longer_names_and_values_that_become_equal(spark):
    fruit = "At the market a man buys 3 apples and 4 pears for his old friend, so how many pieces of fruit does he carry?"
    prize = "In which year did the physicist Marie Curie win her second prize, and for what work did the jury give it to her?"
    texts = [fruit.replace("3", "5").replace("4", "5"), prize.replace("Marie Curie", "Einstein"), prize.replace("Marie Curie", "J. R. Oppenheimer")]
    benchmark = spark.createDataFrame([(0, fruit), (1, prize)], "item_id long, text string")
    found = decontamination.benchmark_matches(_texts(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["at"], r["share"], r["reworded"]) for r in found} == {(i, min(i, 1), 0, 1.0, True) for i in range(3)}


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_texts_they_have_not_seen(spark, kind):
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in "ba de fi go lu".split() for b in "ran tel mos vik dup".split()]

    def sentence(bad):
        words = [rng.choice(plain) for _ in range(8)]
        if bad and kind == "toxic":
            words[rng.randrange(8)] = rng.choice(["grobian", "grobians", "lumpel"])
        return " ".join(words).upper() + "!!" if bad and kind == "quality" else " ".join(words) + "."

    rows = []
    for i in range(600):
        good = i % 3 != 0
        bad_at = rng.randrange(6)
        rows.append((i, " ".join(sentence(not good and (kind == "quality" or k == bad_at)) for k in range(6)), int(good == (kind == "quality"))))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {kind} int")
    seen, unseen = docs.where("doc_id < 400"), docs.where("doc_id >= 400").unionByName(_texts(spark, [None, ""]).withColumn(kind, F.lit(None).cast("int")))
    if kind == "toxic":
        model = toxicity.fit(seen.drop(kind), seen.drop("text"))
        scored = toxicity.score(unseen, model).collect()
        located = toxicity.offending_sentences(unseen, model).collect()
        assert located and all(re.search("grobian|lumpel", r["sentence"]) for r in located)
    else:
        seen, unseen = (d.withColumn("statistics", quality.statistics(F.col("text"))) for d in (seen, unseen))
        model = quality.fit(seen, kind)
        scored = unseen.withColumn("score", quality.probability(F.col("statistics"), model)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    known = [r for r in scored if r[kind] is not None]
    assert sum((r["score"] >= 0.5) == bool(r[kind]) for r in known) >= 0.97 * len(known)

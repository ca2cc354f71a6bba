"""Personal data, secrets and languages. All data in the texts is made up."""

from __future__ import annotations

import random
import re

import pandas as pd
import pyarrow as pa

from podium.llm import credentials, language, personal

PIECES = ["a", "b@", "@", "x.y", "1", "23", ".", "-", "+", "(", ") ", " ", "4111111111111111", "255", "token", "=", "'", ":", "AKIA", "QWERTYUIOP12345678", "api_key", "TOKEN", "0af3" * 7, "İ", "K", "é", "1.2.3.4"]


def test_base_spans_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(1, 14)))
        emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s[:3] for s in personal.base_spans(text) if s[0] in ("email", "ip")] == emails + ips
        hexes = [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        keys = [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found = [s[:3] for s in credentials.find_in(text)]
        assert [s for s in found if s[0] == "hex"] == hexes and [s for s in found if s[0] == "access"] == keys


def test_lists_lose_no_item_beside_one_that_a_pattern_finds():
    # Made-up numbers and addresses.
    lists = {
        "call +12125550142, 415-555-0187 today": ("phone", "415-555-0187"),
        "call 415-555-0187, +12125550142 today": ("phone", "415-555-0187"),
        "write to a@b.example, postmaster@localhost now": ("email", "postmaster@localhost"),
        "write to root@localhost, a@b.example, postmaster@localhost now": ("email", "postmaster@localhost"),
    }
    for (text, wanted), found in zip(lists.items(), personal.find_in(list(lists), personal.train())):
        assert wanted in [(kind, text[a:b]) for kind, a, b, base in found if not base]
        assert sum(base for *_, base in found) == 1


def test_long_words_are_read_to_their_end():
    # Made-up links, markup and numbers.
    link = "https://shop.example/spring/offers/garden/tools?page=two&sort=price&view=list"
    texts = {
        f"see {link}&phone=415-555-0187&x=1 there": ("phone", "415-555-0187"),
        f'<a href="{link}">mail</a><b>postmaster@localhost</b> there': ("email", "postmaster@localhost"),
        "请" * 70 + "415-555-0187" + "。": ("phone", "415-555-0187"),
    }
    for (text, wanted), found in zip(texts.items(), personal.find_in(list(texts), personal.train())):
        assert [(kind, text[a:b]) for kind, a, b, _ in found] == [wanted]


def test_features_read_a_long_part_to_its_end():
    assert personal.features("a" * 70 + "1" * 12) != personal.features("a" * 70)
    assert "digits 12" in personal.features("a" * 70 + "1" * 12)


def test_checksums_tell_real_tokens():
    body = "a1B2" * 7 + "xy"
    good = f"key ghp_{body}{credentials.checksum(body)} end"
    assert [s[0] for s in credentials.find_in(good)] == ["checked"]
    assert credentials.find_in(good.replace("a1B2", "a1B3", 1)) == []


def test_null_empty_and_long_texts(docs, no_docs):
    for find, into in ((personal.find_personal_data, "personal"), (credentials.find_secrets, "secrets")):
        assert find(docs).where(f"{into} is null").count() == 0
        assert find(no_docs).count() == 0


def test_languages_and_switches(spark):
    kinds = {"aa": "the river and the hill over there", "bb": "der Fluß und ein Hügel über dort", "ru": "река и холм там за лесом"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(text.split(), k=30)), lang) for i, (lang, text) in enumerate([*kinds.items()] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 4 != 2"))
    found = language.identify(docs.where("doc_id % 4 = 2"), model).collect()
    assert all(r.language.lang == r.lang for r in found)
    both = f"{rows[0][1]} {rows[1][1]}"
    answers = language.predict(pa.array([both, None, "", "12 - 3"]), model, 12.0)
    assert [s[0] for s in answers[0][2]] == ["aa", "bb"] and abs(answers[0][2][0][2] - 30) <= 1
    assert [a[0] for a in answers[1:]] == ["und"] * 3


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    rows = [(i, f"the river and the hill {i}", "aa") for i in range(3000)] + [(i, "der Fluß und ein Hügel", "bb") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = {r.lang: r["count"] for r in language.sample(docs, 100).groupBy("lang").count().collect()}
    assert drawn["bb"] == 3 and 50 < drawn["aa"] < 200
    assert {r.lang for r in language.sample(docs, 1).select("lang").distinct().collect()} == {"aa", "bb"}
    assert language.train(docs, 100).langs == ["aa", "bb"]


def test_signs_and_digits_of_any_script_are_no_letters():
    counts = pd.DataFrame({"lang": ["aa", "zh"], "gram": [0, 1], "n": [1, 1]})
    none = ["😀 🎉🎉", "。、「」", "٣٤٥ ١٢", "१२३ ४५", "3 × 4 ÷ 2", "๑๒๓", "１２３"]
    some = ["😀 a", "中。", "٣ ب", "१ क", "é × 2", "๑ก", "１ａ"]
    answers = language.predict(pa.array([*none, *some]), language.Model(counts), 12.0)
    assert [a for a in answers if a[0] == "und"] == [("und", 0.0, [])] * len(none) == answers[:len(none)]

"""Mixes meet their targets; token files give back what the tokenizer gave."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from podium.llm import huffman, mix, tokens


def test_targets_are_met_and_capped(docs, odd_docs, no_docs):
    weights = mix.cycled_weights(docs)
    rows = mix.mix_sources(docs, weights).collect()
    targets = {r.source: r.target for r in rows}
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert target <= 3 * own[0].source_size + 1e-6 and all(r.taken <= 3 * r["size"] for r in own)
    assert abs(sum(targets.values()) - sum(r["size"] for r in rows)) < 1e-3
    again = mix.mix_sources(docs.repartition(2), weights)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)
    taken = mix.repeated(again).agg(F.sum(mix.word_count(F.col("text")))).first()[0]
    assert taken == sum(r.taken for r in rows)
    assert mix.mix_sources(odd_docs, mix.cycled_weights(odd_docs)).count() == 5 and mix.mix_sources(no_docs, weights).count() == 0


def filled(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Targets by clamping sources at ``most`` times their size and sharing the rest again until none is above."""
    targets, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        rest = sum(sizes) - sum(most * sizes[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        for i in free:
            targets[i] = rest * weights[i] / sum(weights[i] for i in free)
        over = [i for i in free if targets[i] > most * sizes[i]]
        if not over:
            break
        for i in over:
            targets[i] = float(most * sizes[i])
            full.add(i)
    return targets


def test_any_source_size_meets_its_target_to_the_word(spark):
    rng = random.Random(6)
    for most, sizes in ((3, [5, 9, 14]), (3, [5, 9, 14, *(rng.randint(1, 400) for _ in range(60))]), (1, [rng.randint(1, 50) for _ in range(30)])):
        rows, weights = [], [i % 3 + 1 for i in range(len(sizes))]
        for source, size in enumerate(sizes):
            while size:
                words = rng.randint(1, size)
                rows.append((len(rows), "w " * words, f"{source:03}"))
                size -= words
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        mixed = mix.mix_sources(docs, mix.cycled_weights(docs), most).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"))
        found = sorted(map(tuple, mixed.collect()))
        for (_, target, taken), expected in zip(found, filled(sizes, weights, most), strict=True):
            assert abs(target - expected) < 1e-6 and abs(taken - expected) <= 1


def test_codes_round_trip_within_their_limit():
    rng = np.random.default_rng(4)
    for n in (1, 2, 7, 3000):
        counts = (rng.pareto(0.5, n) * 5).astype(np.int64) + 1
        bits = huffman.code_lengths(counts, 14)
        assert bits.max() <= 14 and sum(2.0 ** -int(b) for b in bits) <= 1
        symbols = rng.integers(0, n, 1000)
        data, checkpoints = huffman.pack(symbols, bits, huffman.canonical_codes(bits))
        assert (huffman.Decoder(bits).unpack(data, checkpoints, 1000) == symbols).all()


def test_token_files_round_trip(docs, texts, odd_docs, no_docs, tokenizer):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    found, start = {r.doc_id: r for r in tokens.token_files(docs, tokenizer).collect()}, 0
    for i, text in texts:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert tokens.token_files(odd_docs, tokenizer).count() == 5 and tokens.token_files(no_docs, tokenizer).count() == 0


def test_words_encode_as_in_their_text(tokenizer):
    from tokenizers import Tokenizer

    odd = ["a!\x0b!b", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "É ́a", "don't'll  we'd x́. é. Zé, 9.9. $9,", "İI ΑΣ Σ. AΣ.", "\x85 q\x85r ª. x²,"]
    whole = Tokenizer.from_file(tokenizer).encode_batch(odd, add_special_tokens=False)
    assert [x.tolist() for x in tokens.Encoder(tokenizer).encode(odd)] == [e.ids for e in whole]


def test_ids_of_other_tokenizers_and_widths(spark, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    # Made-up texts. The second tokenizer keeps case and white space; the third has an id that needs more than 16 bits.
    other, wide = os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json"), str(tmp_path / "wide.json")
    settings = json.loads(Path(tokenizer).read_text())
    last = settings["model"]["vocab"].pop("zz</w>", None) or settings["model"]["vocab"].pop(next(reversed(settings["model"]["vocab"])))
    settings["model"]["merges"] = []
    settings["model"]["vocab"]["\u0142</w>"] = 70_000 + last
    Path(wide).write_text(json.dumps(settings))
    texts = ["Two  Words\nand more", None, "", "x y z", "don't 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tokens.id_type(t, 2).itemsize for t in (tokenizer, other, wide)] == [2, 2, 4]
    for file in (tokenizer, other, wide):
        own = Tokenizer.from_file(file)
        found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in tokens.token_files(docs, file).collect()}
        assert found == {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}

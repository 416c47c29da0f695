"""Statistics, codecs, mixing, fingerprints and classifiers on small made-up texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from courierlens.llm import language, mixing, piece_codec, quality_model, quality_rules, token_edits, toxicity, winnowing
from courierlens.llm.common import training_texts
from courierlens.llm.statistics import text_statistics

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "▁", "é", "漢", "<0x0A>", "<s>", "'ll", "12", "...", "s"]


def _random_text(rng: random.Random) -> str:
    return "".join(rng.choice(PARTS) for _ in range(rng.choice([0, 1, 8, 60])))


def test_statistics_of_small_texts():
    eight = "a b c d e f g h"
    found = text_statistics(f"{eight}\n{eight}\n\n é#*")
    assert found[:5] == (17, 19, 2, 1, 16)
    assert text_statistics(None)[:5] == text_statistics("")[:5] == text_statistics(" \n ")[:5] == (0, 0, 0, 0, 0)


def test_piece_codec_equals_the_library():
    codec = piece_codec.PieceCodec(piece_codec.read_vocabulary(MODEL))
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(4)
    for text in ["", "aaaa" * 500, *(_random_text(rng) for _ in range(1500))]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text)
        assert codec.decode(ids) == library.decode(library.encode(text))


def test_token_counts_follow_edits():
    count = token_edits.TokenCounter(token_edits.read_ranks(os.path.join(os.path.dirname(MODEL), "byte_bpe_50k.tiktoken")))
    rng = random.Random(5)
    for _ in range(400):
        text = _random_text(rng)
        tree = token_edits.PreTokenTree(text, count)
        for _ in range(3):
            start, removed, inserted = rng.randint(0, len(text) + 1), rng.choice([0, 2, 40]), _random_text(rng)
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert tree.text == text
            assert tree.total == len(count.encoding.encode_ordinary(text))


def _plain_tokens(text: str, ranks: dict[bytes, int]) -> int:
    pieces = [""]
    for i, char in enumerate(text):
        if char == " " and i and text[i - 1] != " ":
            pieces.append("")
        pieces[-1] += char
    count = 0
    for piece in pieces:
        parts = [bytes([byte]) for byte in piece.encode()]
        while joins := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            at = min(joins)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        count += len(parts)
    return count


def test_token_counts_after_each_edit_equal_a_plain_version(spark):
    # "hers" can't be reached by joins, so it never counts as one token.
    words = ["th", "the", " the", "in", "ing", "é", "aa", "aaaa", "  ", "hers", "漢", " a"]
    rng = random.Random(11)
    edits = [[(rng.randint(0, 90), rng.choice([0, 2, 40]), _random_text(rng)) for _ in range(4)] for _ in range(60)]
    rows = [(i, _random_text(rng), changes) for i, changes in enumerate(edits)]
    rows += [
        (100, None, None), (101, "", []), (102, "a" * 5000 + "hers", [(10**9, 5, " the"), (0, 10**9, None)]),
        (103, "the the", [None, (None, 1, "x"), (1, None, "x"), (-1, 1, "x"), (1, -1, "x"), (0, 3, "in")]),
    ]
    schema = "text_id bigint, text string, edits array<struct<start:bigint,removed:bigint,inserted:string>>"
    vocabulary = spark.createDataFrame([(word, 256 + i) for i, word in enumerate(words)], "token string, rank bigint")
    found = token_edits.count_after_each_edit(spark.createDataFrame(rows, schema), vocabulary).collect()
    ranks = {word.encode(): 256 + i for i, word in enumerate(words)}
    expected = []
    for text_id, text, changes in rows:
        text = text or ""
        counts = [_plain_tokens(text, ranks)]
        for change in changes or []:
            if change and None not in change[:2] and min(change[:2]) >= 0:
                text = text[: change[0]] + (change[2] or "") + text[change[0] + change[1] :]
            counts.append(_plain_tokens(text, ranks))
        expected.append((text_id, counts[0], counts[1:], counts[-1]))
    assert sorted(tuple(row) for row in found) == expected
    assert token_edits.count_after_each_edit(spark.createDataFrame([], schema), vocabulary).count() == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", None][i % 3], i) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (9000, None, "c", 1)], "doc_id bigint, text string, source string, size int")
    plan = mixing.mix_plan(docs)
    found = {r.source: r for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    total = sum(r["size"] for r in found.values())
    # Weights by code point: a 3, b 1, c 2, NULL 3; c has no words, so the others share by 3, 1, 3.
    assert found["a"].target == pytest.approx(1.5 * total * 3 / 7)
    assert sum(r.target for r in found.values()) == pytest.approx(1.5 * total)
    assert found["c"].taken == 0
    for source in ("a", "b", None):
        assert found[source].taken == pytest.approx(found[source].target, rel=0.1)
    assert plan.where("taken > 2 * size").count() == 0
    assert plan.exceptAll(mixing.mix_plan(docs)).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_winnowing_marks_equal_a_plain_version(spark):
    rng = random.Random(6)
    texts = [" ".join(str(rng.randint(0, 9)) for _ in range(n)) for n in (0, 1, 2, 5, 6, 40)] + ["x" * 50, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    hashes = spark.createDataFrame([(t,) for t in texts if t], "text string")
    assert hashes.count() == 6
    found = {r.doc_id: r for r in winnowing.fingerprints(docs).select(
        "doc_id", "marks", winnowing.positions(F.col("marks")).alias("at"),
        winnowing.likeness(F.col("marks"), F.col("marks")).alias("same")).collect()}
    for i, text in enumerate(texts):
        places = found[i]["at"]
        characters = (text or "").replace(" ", "")
        grams = max(len(characters) - winnowing.GRAM + 1, 1)
        assert found[i].same == 1.0
        assert bool(places) == bool(characters)
        # Every window of neighbouring hashes holds a mark.
        for start in range(max(grams - winnowing.WINDOW + 1, 1) if characters else 0):
            assert any(start <= p < start + winnowing.WINDOW for p in places)


def test_winnowing_finds_shared_passages_in_short_and_unspaced_texts(spark):
    shared = "".join(chr(0x4E00 + i * 37) for i in range(40))
    pairs = [
        ("the quick brown fox jumps", "the quick brown fox sleeps"),
        (shared, "".join(chr(0x3042 + i) for i in range(5)) + shared),
        ("\U0001F600" * 3 + shared[:15], shared[:15] + " end"),
        ("one two three four", "completely unlike"),
    ]
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string")
    alike = winnowing.likeness(winnowing.marks(F.col("a")), winnowing.marks(F.col("b"))) > 0
    assert [r.alike for r in rows.select("id", alike.alias("alike")).orderBy("id").collect()] == [True, True, True, False]


def test_quality_rules_reject_the_odd_ones(spark):
    rng = random.Random(7)
    clean = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(60)) for _ in range(200)]
    texts = clean + [" ".join(w + "***" for w in clean[0].split()), "same words " * 40, "few words", None, ""]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_words int")
    verdicts = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(docs).collect()}
    assert all(verdicts[i] for i in range(200)) and not any(verdicts[i] for i in range(200, 205))
    passing = quality_rules.passing_documents(docs)
    assert passing.columns == docs.columns and passing.count() == 200
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == 0


def _measured(spark, rows):
    """Statistics of texts of 100 words with a given number of capitals in 500 characters."""
    columns = "doc_id bigint, lang string, source string, n_upper bigint"
    others = {"n_words": 100, "word_chars": 500, "n_lines": 10, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
    return spark.createDataFrame(rows, columns).withColumns({name: F.lit(value) for name, value in others.items()})


def test_a_source_with_more_spread_accepts_more(spark):
    # Both sources have 20 capitals in the middle; one varies by 1, the other by 10.
    rows = [(i, "en", source, 20 + spread * (i % 3 - 1)) for source, spread in (("even", 1), ("mixed", 10)) for i in range(600)]
    rows += [(1000, "en", "even", 60), (1000, "en", "mixed", 60)]
    statistics = _measured(spark, rows)
    judged = quality_rules.judge(statistics, quality_rules.fit_thresholds(statistics))
    assert {r.source: r.kept for r in judged.where("doc_id = 1000").collect()} == {"even": False, "mixed": True}
    assert judged.where("doc_id < 1000 AND NOT kept").count() == 0


def test_limits_change_gradually_with_the_size_of_a_group(spark):
    limits = []
    for size in (20, 99, 100, 101, 400):
        rows = [(i, "en", "large", 20 + 10 * (i % 3 - 1)) for i in range(900)] + [(i, "en", "small", 20 + i % 2) for i in range(size)]
        found = quality_rules.fit_thresholds(_measured(spark, rows)).where("source = 'small'").first()
        limits.append(found.max_upper_rate)
    assert limits == sorted(limits, reverse=True)
    assert limits[1] - limits[3] < 0.06 * (limits[0] - limits[4])


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = random.Random(8)
    def text(words, n=60):
        return " ".join(rng.choice(words) for _ in range(n))
    english, german = ["the", "thing", "with", "that", "other"], ["der", "nicht", "schön", "über", "ich"]
    model = language.fit([(text(w), name) for w, name in ((english, "en"), (german, "de")) for _ in range(20)])
    docs = spark.createDataFrame([(1, text(english)), (2, text(german)), (3, None), (4, "12 %")], "doc_id bigint, text string")
    assert [r.lang_pred for r in language.identify(docs, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]

    plain = [a + b for a in ("ta", "re", "mo", "li", "pu", "so") for b in ("ner", "sol", "vik", "dam", "gat", "rin")]
    # Made-up insults stand for toxic words.
    labelled = [(text(plain + ["grumblefink", "snotwurzel"] * label), label) for _ in range(100) for label in (0, 0, 1, 1)]
    toxic = toxicity.fit(labelled)
    docs = spark.createDataFrame([(1, text(plain)), (2, text(plain) + " snotwurzel grumblefink" * 4), (3, None)], "doc_id bigint, text string")
    scores = [r.score for r in toxicity.toxicity(docs, toxic).orderBy("doc_id").collect()]
    assert scores[1] > 0.5 > max(scores[0], scores[2])

    trees = quality_model.fit_texts([(text(plain) if i % 2 else text(["###"]), i % 2) for i in range(200)])
    docs = spark.createDataFrame([(1, text(plain)), (2, text(["###"]))], "doc_id bigint, text string")
    good, bad = (r.score for r in quality_model.quality(docs, trees).orderBy("doc_id").collect())
    assert good > 0.7 > bad


def test_toxic_words_with_many_endings_are_found():
    rng = random.Random(9)
    parts = ["ta", "re", "mo", "li", "pu", "so", "ner", "vik", "dam", "gat", "rin", "fel", "ko", "zu"]

    def text(toxic):
        words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(80)]
        # A made-up insult that hardly ever has the same ending twice.
        return " ".join(words + ["snorpel" + "".join(rng.choices(parts, k=3)) for _ in range(4 * toxic)])

    model = toxicity.fit([(text(label), label) for _ in range(15) for label in (0, 0, 0, 0, 0, 0, 1, 1, 0, 0)])
    for label in (0, 1):
        logits = [model.weights[0] + sum(w * g for w, g in zip(model.weights[1:], toxicity.window_gains(text(label), model.toxic, model.ordinary))) for _ in range(20)]
        assert sum((logit > 0) == bool(label) for logit in logits) >= 18


def test_rare_labels_are_drawn_for_training(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 50 = 0) AS toxic")
    drawn = training_texts(docs, labels, "toxic", 4, values=(0, 1))
    assert sorted(label for _, label in drawn) == [0] * 4 + [1] * 4


def test_training_takes_the_beginning_of_long_texts_and_one_row_per_id(spark):
    rows = [(1, "a" * 1_500_000, 7), (2, "x", 7), (2, "x", 8), (3, None, 7), (4, "no label", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 0), (None, 1)], "doc_id bigint, toxic int")
    drawn = training_texts(docs, labels, "toxic", 10)
    assert sorted((len(text or ""), label) for text, label in drawn) == [(0, 0), (1, 1), (250_000, 1)]

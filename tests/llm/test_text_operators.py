"""Operators on texts, on small rows made up for the tests, odd ones included."""

import ipaddress
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dealloom.llm import language, quality, surrogates, toxicity
from dealloom.llm.near_duplicates import near_duplicate_groups
from dealloom.llm.packing import WordEncoder, fill_patterns, packed_pieces
from dealloom.llm.recurrent import forward, gradients, new_network, sigmoid
from dealloom.llm.segmentation import Vocabulary, sample_segmentations, segmented_documents
from dealloom.llm.shared import stored_table
from dealloom.llm.shingles import mix
from dealloom.llm.training import labelled_sample

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_BPE = os.path.join(TOKENIZERS, "word_bpe_49k.json")
PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", "  \n\t ", "one", "two words", "Ünï\x1fcode <|endoftext|> J̌ É", "x" * 3000, "Same text here. " * 40]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, and columns whose names clash with results."""
    rows = [(i, t, "c", 1.5) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, component_id string, score double")


def words_like(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label, [len(s) for s in sets]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng = np.random.default_rng(3)
    texts = list(ODD_TEXTS)
    for _ in range(6):
        base = words_like(rng, 60).split()
        for _ in range(12):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 4)):
                copy[at] = words_like(rng, 1)
            texts.append(" ".join(copy).upper())
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b c d", "x")],
                               "doc_id long, text string, n_shingles string")
    got = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in near_duplicate_groups(df, width, percent).collect()}
    label, sizes = brute_groups(texts, width, percent)
    assert got.pop(None) == (None, None, True)
    assert got == {i: (label[i], sizes[i], label[i] == i) for i in range(len(texts))}


def test_packing_encodes_whole_texts_and_leaves_no_gaps(spark, odd):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORD_BPE)
    rows = packed_pieces(odd, WORD_BPE, capacity=64).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 64):
            r = pieces.pop((i, k // 64))
            assert bytes(r.ids) == ids[k:k + 64].tobytes() and (r.start, r.length) == (k, len(ids[k:k + 64]))
            assert r.ids_crc32 == zlib.crc32(bytes(r.ids))
    assert not pieces
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_new_words_are_encoded_together():
    with open(WORD_BPE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    tokenizer, asked = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    # Made up for the test: words of many scripts, and letters that change their length in lower case.
    plain = " ".join(f"w{a}{b}rd" for a in "aeiouäéßжд漢" for b in "abcdefghijklmnopqrstuvwxyz")
    odd = "\u0130stanbul \u00c9cole \u0958 \u1e9e don't 3rd caf\u00e9s, x"
    for text, most in ((plain, 2), (odd, 20)):
        asked.clear()
        assert encoder.ids([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(asked) <= most


def test_patterns_use_every_piece_and_fill_sequences():
    counts = np.random.default_rng(0).integers(0, 50, 257)
    counts[0] = 0
    used = Counter()
    patterns = fill_patterns(counts, 256)
    for pattern, times in patterns:
        assert sum(n * uses for n, uses in pattern.items()) <= 256
        for n, uses in pattern.items():
            used[n] += times * uses
    assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
    least = math.ceil((counts * np.arange(257)).sum() / 256)
    assert sum(times for _, times in patterns) <= least * 1.03 + 1


def test_sampled_segmentations_decode_and_follow_their_probabilities(spark, odd):
    vocabulary = Vocabulary(PIECES)
    found = sample_segmentations([b"the cat"] * 4000, mix(np.arange(4000, dtype=np.uint64)), vocabulary, 3)
    first, scores, chance = Counter(), Counter(), {}
    for each in found:
        assert len({tuple(ids) for ids, _, _ in each}) == 3
        first[tuple(each[0][0])] += 1
        for ids, log, inclusion in each:
            chance[tuple(ids)] = math.exp(log)
            scores[tuple(ids)] += 1 / inclusion / 4000
    for ids, n in first.most_common(2):
        assert abs(n / 4000 - chance[ids]) < 0.03
        assert abs(scores[ids] - 1) < 0.1
    rows = segmented_documents(odd, PIECES, samples=2).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    for r in rows:
        assert r.text_crc32 == zlib.crc32((ODD_TEXTS[r.doc_id] or "").encode()) and r.n_pieces == len(r.ids)


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net, x, mask = new_network(3, 2), rng.normal(size=(3, 4, 3)), np.ones((3, 4), bool)
    mask[1, 2:] = False
    y, w = np.array([1.0, 0, 1]), np.array([1.0, 2, 1])

    def loss():
        p = sigmoid(forward(net, x, mask))
        return -(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / w.sum()

    grads, dx = gradients(net, x, mask, y, w)
    for values, grad in [(net[k], grads[k]) for k in net] + [(x, dx)]:
        for i in np.ndindex(values.shape):
            kept = values[i]
            values[i] = kept + 1e-5
            high = loss()
            values[i] = kept - 1e-5
            low = loss()
            values[i] = kept
            assert abs((high - low) / 2e-5 - grad[i]) < 1e-7


def test_toxicity_finds_inflected_slurs_in_long_texts(spark, odd):
    rng = np.random.default_rng(5)
    # "glumph" stands in for a slur.
    clean = [words_like(rng, 80) for _ in range(300)]
    rude = [f"{words_like(rng, 40)} glumph{words_like(rng, 1)[:2]} {words_like(rng, 40)}" for _ in range(100)]
    model = toxicity.train(clean[:200] + rude[:60], np.r_[np.zeros(200), np.ones(60)])
    score = lambda texts: sigmoid(model.scores([toxicity.words_of(t) for t in texts]))
    assert (score(rude[60:]) >= toxicity.CUT).mean() > 0.95 and (score(clean[200:]) < toxicity.CUT).mean() > 0.95
    assert score([words_like(rng, 5000) + " glumphs"])[0] >= toxicity.CUT
    scores = odd.select(toxicity.toxicity_score(spark, model, odd["text"]).alias("s")).collect()
    assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= r.s < toxicity.CUT for r in scores)
    empty = toxicity.train([], np.array([]))
    assert 0 <= sigmoid(empty.scores([["a"]]))[0] <= 1


def test_toxicity_scores_every_window_with_learnt_vectors():
    rng = np.random.default_rng(9)
    # "glumph" stands in for a slur.
    clean, rude = [words_like(rng, 40) for _ in range(80)], [f"{words_like(rng, 20)} glumph {words_like(rng, 20)}" for _ in range(40)]
    model = toxicity.train(clean + rude, np.r_[np.zeros(80), np.ones(40)])
    assert len(model.vectors) > 1 and (np.abs(model.vectors[1:]) > 0).all()
    for text in ["glumph", f"{words_like(rng, 30)} glumphs {words_like(rng, 3)} glumph {words_like(rng, 9)}", words_like(rng, 30)]:
        words = toxicity.words_of(text)
        words = ["zz"] * 11 + words + ["zz"] * 11
        plain = []
        for start in range(len(words) - 11):
            rows = [model.feature_rows(w) for w in words[start:start + 12]]
            x = [np.r_[model.vectors[own], model.vectors[parts].mean(axis=0) if parts else np.zeros(4)] for own, parts in rows]
            plain.append(forward(model.net, np.array([x]), np.ones((1, 12), bool))[0])
        neutral = forward(model.net, np.zeros((1, 12, 8)), np.ones((1, 12), bool))[0]
        assert model.scores([toxicity.words_of(text)])[0] == pytest.approx(max([neutral, *plain]))


def test_quality_ranks_prose_above_noise(odd):
    rng = np.random.default_rng(6)
    good = [words_like(rng, 100).replace(" ", ". ", 5) for _ in range(60)]
    poor = [" ".join([words_like(rng, 1)] * 80) for _ in range(30)] + [words_like(rng, 50).replace(" ", "### ") for _ in range(30)]
    model = quality.train(good[:40] + poor[10:50], np.r_[np.ones(40), np.zeros(40)], poor_share=0.5)
    score = lambda texts: model.scores(np.array([quality.measures(t) for t in texts]))
    assert (score(good[40:]) >= quality.CUT).all() and (score(poor[:10] + poor[50:]) < quality.CUT).all()
    rows = quality.score_quality(odd, model).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in rows)


def log_sum(data, pieces):
    """The log probability of a string over all segmentations, place by place."""
    ahead, longest = [0.0], max(map(len, pieces))
    for j in range(1, len(data) + 1):
        ways = [ahead[i] + pieces[data[i:j]] for i in range(max(0, j - longest), j) if data[i:j] in pieces]
        ahead.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
    return ahead[-1]


def test_language_scores_sum_over_all_segmentations(spark, odd):
    texts = ["the cat and the dog sat", "le chat et le chien dorment"] * 5
    model = language.train(texts, ["en", "fr"] * 5, PIECES)
    for word in ("chatter", "é", "x" * 600):
        for column in range(2):
            total = log_sum(b" " + word.encode(), dict(zip(model.table.pieces, np.log(model.weights[:-1, column]))))
            assert abs(model.word_scores([word])[0, column] - total) < 1e-6
    found = [r.f for r in odd.select(language.language_of(spark, model, odd["text"]).alias("f")).collect()]
    assert [f.lang_pred for f in found[:3]] == ["und"] * 3 and all(0 <= f.score <= 1 for f in found)
    assert found[4].lang_pred in ("en", "fr")


def test_numbers_are_no_letters_and_long_pieces_count():
    assert language.letters_of("½ ① Ⅷ 12 ٣ Straße x²") == ["straße", "x²"]
    assert max(map(len, language.public_pieces(PIECES))) > 16


def test_pieces_count_anywhere_in_long_words():
    word = "information" * 150
    model = language.train([word + " and some words", "und andere informationen"], ["en", "de"], PIECES)
    for column in range(2):
        logs = dict(zip(model.table.pieces, np.log(model.weights[:-1, column])))
        for text in (word, word[:511], word[:512], "xyz" * 700):
            assert math.isclose(model.word_scores([text])[0, column], log_sum(b" " + text.encode(), logs), rel_tol=1e-9)
    vocabulary = Vocabulary(PIECES)
    logs = dict(zip(vocabulary.table.pieces, np.log(vocabulary.weights[:-1])))
    names = dict(zip(vocabulary.ids.tolist(), vocabulary.table.pieces))
    text = word.encode()
    for ids, log, _ in sample_segmentations([text], np.array([5], np.uint64), vocabulary, 2)[0]:
        assert vocabulary.decode(ids) == text
        assert math.isclose(log, sum(logs[names[i]] for i in ids.tolist()) - log_sum(b" " + text, logs), abs_tol=1e-6)


def test_one_long_text_leaves_the_other_examples(spark):
    texts = ["short text"] * 40 + ["long " * 400_000]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    sample = labelled_sample(docs, docs.select("doc_id", "label"), characters=20_000)
    assert sample["text"].tolist() == texts[:40]
    longest = labelled_sample(docs.where("doc_id = 40"), docs.select("doc_id", "label"), characters=20_000)
    assert longest["text"].tolist() == texts[40:]


def test_surrogates_keep_form_and_identity(spark):
    # All of these people, numbers and credentials are made up.
    texts = ["Write to ann.lee7@mail.example.com or +1 (437) 555-0689, card 4059336002533271.",
             "Mrs. Anna Smith met Mr John Smith. Mr Smith paid from 10.0.0.255.",
             "ann.lee7@mail.example.com again; password=e9b9ed9cc9999999d9",
             "Clean: 1234567812345678, 2021-04-01, v1.2.3, 12:30.", "", None]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    rows = {r.doc_id: r for r in surrogates.with_surrogates(df, "key").collect()}
    assert [rows[i].n_replaced for i in range(6)] == [3, 6, 2, 0, 0, 0]
    assert all(rows[i].text == texts[i] for i in (3, 4, 5))
    mail = re.match(r"Write to (\S+@\S+) or \+1 \(\d{3}\) \d{3}-\d{4}, card (4\d{15})\.$", rows[0].text)
    assert mail and rows[2].text.startswith(mail[1] + " again; password=")
    digits = [int(c) for c in mail[2][::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    anna = re.match(r"Mrs\. (\w+) (\w+) met Mr (\w+) (\w+)\. Mr (\w+) paid", rows[1].text)
    assert anna[2] == anna[4] == anna[5] and anna[1] in surrogates.GIVEN["female"] and anna[3] in surrogates.GIVEN["male"]
    for secret in ("ann.lee7", "555-0689", "4059336002533271", "Anna Smith", "10.0.0.255", "e9b9ed9cc9999999d9"):
        assert not any(secret in (r.text or "") for r in rows.values())


def test_many_names_stay_distinct(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"B{a}{b}o" for a in letters for b in letters]
    df = spark.createDataFrame([(i, f"Mr {n} came.") for i, n in enumerate(names)], "doc_id long, text string")
    texts = [r.text for r in surrogates.with_surrogates(df, "key").collect()]
    assert len(set(texts)) == len(names) and not {f"Mr {n} came." for n in names} & set(texts)


def test_every_unit_settles(spark):
    # Names and secrets are made up; there are more given names than the lists hold, doubled or not.
    letters = "abcdefghijklmnopqrstuvwxyz"
    given = [f"Q{a}{b}u" for a in letters for b in letters]
    texts = ([f"Mr {n} Smith came." for n in given] + [f"Госпожа Щ{a}{b}ъ Щукина пришла." for a in "абвгдежзик" for b in "абвгдежзик"]
             + [f"password: *******{d}" for d in range(10)])
    masked = ["password: ********", "token=•••••••••"]
    df = spark.createDataFrame(list(enumerate(texts + masked + ["password: секретно"])), "doc_id long, text string")
    got = [r.text for r in surrogates.with_surrogates(df, "key").orderBy("doc_id").collect()]
    assert len(set(got)) == len(got) and not set(texts) & set(got)
    assert got[-3:-1] == masked and re.fullmatch("password: [a-f]{8}", got[-1])


def test_long_secrets_are_replaced_whole(spark):
    # The token is made up.
    df = spark.createDataFrame([(1, "token=" + "Zz9" * 170 + " end")], "doc_id long, text string")
    text = surrogates.with_surrogates(df, "key").first().text
    assert re.fullmatch("token=[A-Fa-f0-9]{510} end", text) and "Zz9" not in text


def test_cards_are_found_beside_other_numbers(spark):
    # Card, phone and social security numbers are made up.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 12/27", f"{card} 123", f"2024 {card}", f"{card} 5500 0000 0000 0004 12", "4111111111111111 12-27",
             "41111111 11111111 123", "3782 822463 10005 1234", "2024 555-123-4567", "123-45-6789 123-45-6780"]
    clean = ["2021-04-01 2021-04-02", "1234 5678 1234 5678 12"]
    df = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    rows = surrogates.with_surrogates(df, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 1, 2, 1, 1, 1, 1, 2, 0, 0]
    for old, r in zip(texts, rows):
        assert re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", old) and r.text != old
        assert not re.search("1111 1111|11111111|822463|123-4567|45-678", r.text)
    assert [r.text for r in rows[-2:]] == clean


def test_names_after_any_title(spark):
    # All people are made up.
    texts = ["Dr Adamsen came", "Prof. Lindqvist's book", "MR Quimby spoke", "Mrs Mary-Ann O'Brien and O'Brien left", "Mr A went"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.with_surrogates(df, "test key").collect()}
    assert not any(name in text for text, _ in got.values() for name in ("Adamsen", "Lindqvist", "Quimby", "Mary", "O'Brien"))
    assert got[1][0].startswith("Prof. ") and got[1][0].endswith("'s book")
    assert [got[i][1] for i in range(5)] == [1, 1, 1, 3, 0]


def test_later_mentions_get_the_same_names(spark):
    # The people are made up.
    text = "Smith? Mr John Smith-Jones met Mrs Smith. Smith's friend John left; Smith-Jones and Smithson stayed."
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = surrogates.with_surrogates(df, "key").first()
    found = re.fullmatch(r"(\w+)\? Mr (\w+) (\w+) met Mrs (\w+)\. (\w+)'s friend (\w+) left; (\w+) and Smithson stayed\.", row.text)
    assert found and found[1] == found[4] == found[5] != found[3] == found[7] and found[2] == found[6]
    assert row.n_replaced == 7 and not {"John", "Smith", "Jones"} & set(re.findall(r"\w+", row.text))


def test_one_surrogate_for_a_given_name_that_is_also_a_family_name(spark):
    # The people are made up.
    df = spark.createDataFrame([(1, "Mr Thomas came. Mr Thomas Brown left. Thomas sang.")], "doc_id long, text string")
    text = surrogates.with_surrogates(df, "key").first().text
    found = re.fullmatch(r"Mr (\w+) came\. Mr (\w+) (\w+) left\. (\w+) sang\.", text)
    assert found and found[1] == found[2] == found[4] != "Thomas" and found[3] != "Brown"


def test_numbers_and_addresses_in_rarer_forms(spark):
    # All numbers and addresses are made up.
    texts = ["Call 6123 4567 now", "Call 437 555 0689.", "Pay to gb29nwbk60161331926819", "Pay de89 3704 0044 0532 0130 00 soon",
             "From 2001:db8:85a3::8a2e:370:7334 on", "At fe80::1ff:fe23:4567:890a.", "Net 2001:0db8:0000:0000:0000:ff00:0042:8329"]
    clean = ["At 12:30:45, ratio 2001:3", "abc::def std::cafe", "2019 2020 2021", "in2020 with some more words that fit", "years 1998 2004"]
    df = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    rows = surrogates.with_surrogates(df, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(texts) + [0] * len(clean)
    for old, r in zip(texts, rows):
        assert r.text != old and re.sub("[0-9]", "0", r.text.split()[0]) == old.split()[0] and len(r.text) == len(old)
    for r in rows[4:7]:
        ipaddress.IPv6Address(r.text.split()[1].rstrip("."))
    assert [r.text for r in rows[len(texts):]] == clean


def test_stored_tables_hold_no_personal_data(spark, monkeypatch):
    # The people, address and secret are made up. More names than the lists hold, so some try again.
    stored = []

    def keep(df, label):
        stored.append(stored_table(df, label))
        return stored[-1]

    monkeypatch.setattr(surrogates, "stored_table", keep)
    texts = [f"Mr Q{a}u Smith, q{a}@mail.example.com, password=hidden{a}{a}{a}" for a in "abcdefghijklmnopqrstuvwxyz"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    results = " ".join(r.text for r in surrogates.with_surrogates(df, "key").collect())
    words = set(re.findall(r"[^\s,=]{4,}", " ".join(texts) + " " + results)) - {"password"}
    values = " ".join(str(tuple(r)) for table in stored for r in table.collect())
    assert len(stored) > 3 and not [w for w in words if w in values]


def test_columns_named_like_working_columns_stay(spark):
    # The person is made up.
    df = spark.createDataFrame([("Mr Smith came", 1, "a", 2.0, "b")], "text string, _found int, _names string, __text double, _tried string")
    row = surrogates.with_surrogates(df, "key").first()
    assert (row._found, row._names, row["__text"], row._tried, row.n_replaced) == (1, "a", 2.0, "b", 1) and "Smith" not in row.text


def test_empty_tables(spark, odd):
    none = odd.where("false")
    assert near_duplicate_groups(none).count() == 0
    assert packed_pieces(none, WORD_BPE).count() == 0
    assert segmented_documents(none, PIECES).count() == 0
    assert surrogates.with_surrogates(none, "key").count() == 0

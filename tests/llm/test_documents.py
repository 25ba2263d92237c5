"""Operators on documents, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelflow.llm import (context_mixing, language_id, line_dedup, packing, pseudonyms, queries, repetition,
                            simhash, viterbi)
from parcelflow.llm.components import connected_components
from parcelflow.workspace import cut_lineage

SCHEMA = "doc_id long, text string, lang string, chunk int, word string"
SYLLABLES = {"en": "the er on an re he in ed".split(), "de": "der sch ein ung ach ü keit ie".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, copies, near copies, and odd ones; extra columns have clashing names."""
    rng = random.Random(7)
    texts = [(prose(rng, rng.randint(5, 400), lang), lang) for _ in range(15) for lang in ("en", "de")]
    texts += [(texts[0][0], "en"), (texts[1][0] + " ein", "de"), (None, None), ("", "en"), (" \n\t ", None),
              ("12 % 34", "de"), ("x", None), ("a  b   c \n d\x01e <|endoftext|> né 日本 𝄞", "en"),
              ("again and again " * 300, "en"), (prose(rng, 6000), "en"), ("\n".join(["one line here"] * 4), "en")]
    return [(i, text, lang, 1, "w") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(1, i) for i in range(2, 60)] + [(100 + i, 101 + i) for i in range(40)] \
        + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(5, 5), (7, None)]
    groups = {}
    for a, b in links:
        if b is not None and a != b:
            both = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(both, both))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: min(g) for x, g in groups.items()}
    assert len(found) == len(groups)


def simhash_of(text):
    words = words_of(lowered(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows):
    prints = {i: simhash_of(t) for i, t, *_ in rows}
    group = {i: {i} for i in prints}
    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
            both = group[a] | group[b]
            group.update(dict.fromkeys(both, both))
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in found} == {
        i: (p, min(group[i])) for i, p in prints.items()}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == {min(g) for g in group.values()}


def test_similar_fingerprints_find_every_pair(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    near = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 3))}) for b in base * 8}
    signed = sorted(x - (x >> 63 << 64) for x in near)
    found = simhash.similar_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long"), 2).collect()
    assert {(r.a, r.b) for r in found} == {
        (a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size, pieces, used = 256, {}, {}
    for r in packing.pack_documents(docs, max_tokens=size).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = 0
    for i, text, *_ in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == size for r in own[1:])
        for r in own:
            part = np.array(ids[r.start:r.start + r.length], "<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
    for places in used.values():
        ends = [0] + [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= size
    assert len(used) <= math.ceil(total / size) + 1


def test_units_are_encoded_in_small_lots():
    """What the tokenizer returns for each unit takes far more memory than the ids that are kept."""
    model = packing.BytePairTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    inner, lots = model._model, []

    class Recorder:
        def encode_batch_fast(self, units, **options):
            lots.append(len(units))
            return inner.encode_batch_fast(units, **options)

    model._model = Recorder()
    units = [f" unit{i}" for i in range(9_000)]
    ids = [np.frombuffer(x, np.uint32).tolist() for x in model.unit_ids(units)]
    assert sum(lots) == len(units) and max(lots) <= 2_000
    assert ids == [inner.encode(u, add_special_tokens=False).ids for u in units]


def test_reduction_is_never_worse_than_the_optimum():
    def optimum(sizes, room):
        best = len(sizes)

        def place(i, bins):
            nonlocal best
            if len(bins) >= best:
                return
            if i == len(sizes):
                best = len(bins)
                return
            for k in {b: k for k, b in enumerate(bins)}.values():
                if bins[k] >= sizes[i]:
                    place(i + 1, bins[:k] + [bins[k] - sizes[i]] + bins[k + 1:])
            place(i + 1, bins + [room - sizes[i]])

        place(0, [])
        return best

    rng = random.Random(5)
    for _ in range(60):
        sizes = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        plan = packing.plan_sequences(Counter(sizes), 20)
        held = Counter()
        for times, lengths in plan:
            assert sum(n * each for n, each in lengths) <= 20
            for n, each in lengths:
                held[n] += times * each
        assert held == Counter(sizes)
        assert optimum(sizes, 20) <= sum(t for t, _ in plan) <= optimum(sizes, 20) + 1


def test_repetition_figures(docs, rows):
    found = {r.doc_id: r for r in repetition.measure_repetition(docs, min_repeat=6).collect()}
    for i, text, *_ in rows:
        words = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = found[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        for least, name in ((5, "n_repeat_words"), (6, "covered_words")):
            seen = Counter(tuple(words[k:k + least]) for k in range(len(words) - least + 1))
            inside = {k + d for k in range(len(words) - least + 1)
                      if seen[tuple(words[k:k + least])] > 1 for d in range(least)}
            assert r[name] == len(inside)
        if len(words) < 500:
            longest = max((n for n in range(6, len(words)) if max(Counter(
                tuple(words[k:k + n]) for k in range(len(words) - n + 1)).values()) > 1), default=0)
            assert r.longest_repeat == longest


def test_languages_of_held_out_texts(spark, docs, rows):
    model = language_id.learn_languages(docs.where("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    for i, text, lang, *_ in rows:
        assert 0 <= found[i].score <= 1
        if not re.search(r"[^\W\d_]", text or ""):
            assert found[i].lang_pred == "und"
        elif i < 30:
            assert found[i].lang_pred == lang
    none = language_id.learn_languages(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_word_score_sums_all_segmentations():
    model = language_id.LanguageModel(["x"], ["a", "ab", "b", "▁", "▁a"], np.array([[.1], [.2], [.3], [.15], [.05], [.01]]))
    expected = .15 * .1 * .3 + .15 * .2 + .05 * .3
    assert model.word_scores(["▁ab"])[0, 0] == pytest.approx(math.log(expected))


def test_text_probabilities(docs, rows):
    found = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = {i: words_of(lowered(t)) + ["\n"] for i, t, *_ in rows}
    seen = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total = sum(seen.values())
    for i, ws in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
        assert math.isfinite(r.score) and r.score < 0


def plain_contexts(text, i):
    """The bytes that each context of byte i consists of."""
    starts = [0] + [j + 1 for j in range(i) if text[j] in b" \t\n\v\f\r"]
    padded = b"\xff" * 5 + text[:i]
    return text[starts[-1]:i], text[starts[-2] if len(starts) > 1 else 0:i], padded[-2:], padded[-3:], padded[-5:]


def test_mixed_bits_match_a_plain_reading():
    learnt = ["the hand and the  rest", "a hand\n", "", "né the rest"]
    data, ends = context_mixing.text_bytes(pa.array(learnt))
    counts = np.zeros((context_mixing.CONTEXTS, 1 << 22), np.uint32)
    context_mixing.count_bits(data, ends, counts)
    mixer = context_mixing.BitMixer.untrained(context_mixing.log_odds(counts.ravel()))
    seen = Counter()
    for text in (x.encode() + b"\xff" for x in learnt):
        for i, byte in enumerate(text):
            for k, context in enumerate(plain_contexts(text, i)):
                for j in range(8):
                    seen[k, context, j, byte >> 8 - j, byte >> 7 - j & 1] += 1

    def odds(k, context, j, byte):
        zeros, ones = (seen[k, context, j, byte >> 8 - j, bit] for bit in (0, 1))
        return round(math.log((ones + 0.4) / (zeros + 0.4)) * 16) / 16

    texts = ["The hand and a rest ", "né", "", "hand hand hand"]
    for text, found in zip(texts, mixer.read(*context_mixing.text_bytes(pa.array(texts)))[0]):
        text, weights, expected = text.lower().encode() + b"\xff", {}, 0.0
        for i, byte in enumerate(text):
            contexts = plain_contexts(text, i)
            for j in range(8):
                gate = sum(odds(k, c, j // 4 * 4, byte) != 0 for k, c in enumerate(contexts))
                own = weights.setdefault((gate, j), [0.3] * len(contexts))
                given = [odds(k, c, j, byte) for k, c in enumerate(contexts)]
                one = 1 / (1 + math.exp(-sum(w * x for w, x in zip(own, given))))
                bit = byte >> 7 - j & 1
                expected += math.log(one if bit else 1 - one)
                weights[gate, j] = [w + 0.01 * (bit - one) * x for w, x in zip(own, given)]
        assert found == pytest.approx(expected, rel=1e-4)


def test_long_texts_are_read_whole():
    mixer = context_mixing.BitMixer.untrained(np.zeros(context_mixing.CONTEXTS << 16, np.int8))
    texts = pa.array(["ab " * 5000, "x"])
    assert mixer.read(*context_mixing.text_bytes(texts))[0] == pytest.approx([-15001 * 8 * math.log(2), -16 * math.log(2)])


def test_sentencepiece_ids_are_the_best_path():
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    values = -np.random.default_rng(4).uniform(5, 15, library.get_piece_size())
    own = viterbi.PieceEncoder(path, values)
    pieces = {library.id_to_piece(i): i for i in range(259, library.get_piece_size())}
    texts = ["hest", "other the  end", "né 𝄞x", "", "a\x01b c", "ariear enestion."]
    ids, ends = own.encode(pa.array(texts))
    assert own.decode(ids, ends).to_pylist() == texts
    for k in (0, 1, 5):
        text, best = "▁" + texts[k].replace(" ", "▁"), [(0.0, [])]
        for end in range(1, len(text) + 1):
            found = [(best[a], pieces[text[a:end]]) for a in range(end) if text[a:end] in pieces]
            best.append(max((score + values[i], [*path, i]) for (score, path), i in found))
        assert ids[ends[k]:ends[k + 1]].tolist() == best[-1][1]


def test_piece_scores_follow_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([("the the the of",)] * 4 + [(None,)], "text string")
    ids = viterbi.PieceEncoder(path, scores := viterbi.learn_piece_scores(docs, path)).encode(pa.array(["the of"]))[0]
    assert np.exp(scores).sum() == pytest.approx(1) and len(ids) == 2
    assert np.exp(scores[ids[0]] - scores[ids[1]]) == pytest.approx(3, rel=0.1)


def test_piece_scores_count_every_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.range(9000).selectExpr("if(id % 3 = 0, 'of', 'the') AS text")
    ids = viterbi.PieceEncoder(path, scores := viterbi.learn_piece_scores(docs, path)).encode(pa.array(["the of"]))[0]
    assert np.exp(scores[ids]) * (9000 + 0.1 * len(scores)) == pytest.approx([6000.1, 3000.1])


def test_encoded_documents_are_restored(docs):
    assert [r.restored for r in viterbi.encode_documents(docs).collect()] == [True] * docs.count()


def test_similar_lines_are_dropped_once(spark):
    rng = random.Random(9)
    line = prose(rng, 60)
    other = prose(rng, 60)
    rows = [(1, f"{line}\n\n{other}"), (2, line + " on\nshort"), (3, other), (4, None), (5, ""), (6, "short\nnew"),
            (7, f"{line}\n{line}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {
        1: rows[0][1], 2: "short", 3: "", 4: None, 5: "", 6: "new", 7: ""}


def test_crowded_buckets_are_divided(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 4)
    rng = random.Random(2)
    passage = prose(rng, 60)
    around = [f"{prose(rng, 25)} {passage}" for _ in range(30)]
    rows = [(i, line + end) for i, (line, end) in enumerate((x, e) for e in ("", " on", " he") for x in around)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.text} == set(range(30))


def shingle_set(line):
    return {line[i:i + 8] for i in range(max(len(line) - 7, 1))}


def test_crowded_buckets_match_brute_force(spark):
    """Made-up lines around one passage: all share buckets, few are similar."""
    rng = random.Random(4)
    passage = prose(rng, 40)
    lines = []
    for _ in range(150):
        own = prose(rng, 12).split()
        lines.append(" ".join([*own, passage]))
        own[rng.randrange(12)], own[rng.randrange(12)] = prose(rng, 2).split()
        lines.append(" ".join([*own, passage, prose(rng, 3)]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sketches = cut_lineage(line_dedup.sketch_lines(docs))
    found = {r.doc_id: r.component for r in line_dedup.similar_lines(docs, sketches, 0.8).join(sketches, "id").collect()}
    sets = [shingle_set(x) for x in lines]
    group = list(range(len(lines)))
    for a, b in combinations(group[:], 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    expected = {frozenset(i for i, h in enumerate(group) if h == g) for g in group if group.count(g) > 1}
    assert len(expected) > 20
    assert {frozenset(i for i in found if found[i] == c) for c in found.values()} == expected


def test_most_similar_lines_are_found(spark):
    """Made-up lines changed more and more, against all pairs."""
    rng = random.Random(8)
    lines = []
    for _ in range(120):
        words = prose(rng, rng.randint(12, 60)).split()
        for _ in range(3):
            lines.append(" ".join(words))
            words[rng.randrange(len(words))] = prose(rng, 1)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sketches = cut_lineage(line_dedup.sketch_lines(docs))
    found = {r.doc_id: r.component for r in line_dedup.similar_lines(docs, sketches, 0.8).join(sketches, "id").collect()}
    sets = [shingle_set(x) for x in lines]
    similar = [(a, b) for a, b in combinations(range(len(lines)), 2)
               if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    joined = sum(found.get(a, -1) == found.get(b, -2) for a, b in similar)
    assert len(similar) > 150 and joined >= 0.95 * len(similar)


def test_blank_lines_missing_ids_and_other_columns(spark):
    """Made-up texts with CRLF line ends, a row without an id, and columns named like the operator's own."""
    text = "first line here\r\n\r\nsecond line here\r\n\r\n"
    rows = [(1, text, "a", 5), (2, text, "b", 6), (None, text, "c", 7)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, kept string, row int"))
    assert found.columns == ["doc_id", "text", "kept", "row"]
    assert {tuple(r) for r in found.collect()} == {rows[0], (2, "\r\n\r\n", "b", 6), rows[2]}


def test_shingles_keep_letters_whole(spark):
    line = "".join(chr(0x1F600 + i) for i in range(9)) + "é"
    shingles = spark.range(1).select(line_dedup._shingles(F.lit(line))).first()[0]
    hashes, ends = line_dedup.shingle_hashes(pa.array([line, "short", line[1:9]]))
    assert shingles == [line[i:i + 8] for i in range(3)]
    assert ends.tolist() == [0, 3, 4, 5] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 4


def test_lines_without_spaces_are_compared_whole(spark):
    """Made-up lines that differ in their first characters only."""
    rng = random.Random(5)
    line = prose(rng, 60).replace(" ", "")
    rows = [(1, "日本" + line), (2, "東京" + line), (3, "日本" + prose(rng, 60).replace(" ", ""))]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "", 3: rows[2][1]}


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_pseudonyms(spark):
    # Made-up personal data.
    text = ("card 4845168114407329 16.120.181.235 or 4845 1681 1440 7329, call +1 (377) 555-0271 on 2024-02-29, "
            "jo.doe.5@mail9.example.com 123-45-6789")
    plain = "Version 2.0, 4845168114407328, 999.1.1.1, 2023-02-30 stay"
    rows = [(1, text), (2, plain), (3, None), (4, ""), (5, "see 16.120.181.235")]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymize(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert (found[2], found[3], found[4]) == (plain, None, "")
    new = re.fullmatch(r"card (\d{16}) ([\d.]+) or ([\d ]{19}), call (\+1 \(\d{3}\) \d{3}-\d{4}) on (\d{4}-\d\d-\d\d), "
                       r"(\w+)@mail9.example.com (123-\d\d-\d{4})", found[1])
    assert luhn(new[1]) and new[1] == new[3].replace(" ", "") and new[1] not in text
    assert found[5] == f"see {new[2]}" and not any(new[k] in text for k in (2, 4, 5, 6, 7))


def test_long_cards_and_month_first_dates_keep_their_differences(spark):
    # Made-up numbers and dates.
    def card(start, size):
        body = str(start).zfill(size - 1)
        return body + next(c for c in "0123456789" if luhn(body + c))

    values = [card(n, size) for size in (18, 19) for n in (1, 999999999, 99999999999999999, 99999999999999998)]
    values += ["12/25/1990", "25/12/1990", "12/26/1990", "02/13/2000"]
    found = pseudonyms.pseudonymize(
        spark.createDataFrame([(f"see {v} {v}",) for v in values], "text string"), "k").collect()
    new = [r.text.split()[1:] for r in found]
    assert all(a == b for a, b in new) and len({a for a, _ in new}) == len(values)
    assert not {a for a, _ in new} & set(values)
    assert all(len(a) == len(v) and luhn(a) for (a, _), v in zip(new[:8], values))
    assert [int(new[i][0][3:5]) > 12 for i in (8, 10, 11)] == [True] * 3


def test_key_is_secret(spark, capsys):
    docs = spark.createDataFrame([("call 377 555-0271",)], "text string")
    found = pseudonyms.pseudonymize(docs, "made-up-key")
    found.explain(True)
    assert "Subquery" in (plan := capsys.readouterr().out) and "made-up-key" not in plan
    assert found.columns == ["text"]
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(docs, "")
    assert pseudonyms.key_of(spark) != pseudonyms.key_of(spark)


def test_unlabelled_documents_with_letters_stay(docs, rows):
    kept = language_id.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows if any(c.isalpha() for c in r[1] or "")}


def test_repetition_verdict_matches_brute_force(spark, tmp_path):
    """Made-up texts that repeat runs of 6, 12 and 60 words."""
    rng = random.Random(9)
    texts = [None, "too short"]
    for run, size in [(0, 50), (6, 200), (12, 100), (12, 200), (12, 300), (60, 1500), (50, 1500), (30, 100)]:
        own = [f"{prose(rng, 1)}{i}" for i in range(size)]
        texts.append(" ".join(own[:size // 2] + own[:run] + own[size // 2:]))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def covered(words, window):
        places = {}
        for i in range(len(words) - window + 1):
            places.setdefault(tuple(words[i:i + window]), []).append(i)
        return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(window)})

    expected = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        base = len(words) < 10 or covered(words, 5) > 0.2 * len(words)
        expected[i] = (base, not base and covered(words, 10) <= 0.1 * len(words) and not covered(words, 51))
    found = {r.doc_id: (r.base_failed, r.kept) for r in queries.repetition_verdicts(spark, str(tmp_path)).collect()}
    assert found == expected and (False, False) in expected.values()


def test_permutation_hits_every_value(spark):
    values = spark.range(600).select(pseudonyms.permuted(F.col("id"), 20, 30, "k").alias("v")).collect()
    assert sorted(r.v for r in values) == list(range(600))


@pytest.mark.parametrize("job", [
    simhash.near_duplicate_groups, packing.pack_documents, repetition.measure_repetition, viterbi.encode_documents,
    line_dedup.drop_repeated_lines, language_id.keep_identified, lambda d: pseudonyms.pseudonymize(d, "k"),
    lambda d: context_mixing.score_texts(d, F.lit(True))])
def test_empty_table(docs, job):
    assert job(docs.where("false")).count() == 0


def test_identified_documents_are_not_joined_back(docs):
    plan = language_id.keep_identified(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_words_are_counted_and_looked_up_in_one_shuffle(docs):
    plan = context_mixing.score_texts(docs, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "hashpartitioning(word" not in plan

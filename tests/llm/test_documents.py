"""Document operators against brute force on small made-up texts, odd rows included."""

import glob
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from drivesense.llm import decontamination, language_id, line_dedup, mixing, near_dedup, private_data
from drivesense.llm.private_patterns import pattern_spans

SCHEMA = "doc_id long, text string, source string, removed string, COPIES int"


def documents(spark, texts, sources=("a",)):
    """Rows with clashing extra columns."""
    return spark.createDataFrame([(k, t, sources[k % len(sources)], "old", 5) for k, t in enumerate(texts)], SCHEMA)


def _words(dice, n, size=3):
    return ["".join(dice.choices("abcdefghij", k=size)) for _ in range(n)]


def _odd(frame):
    row = frame.limit(1)
    return frame.union(row).union(row.withColumn("doc_id", F.lit(None).cast("long")))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    dice, texts = random.Random(1), [None, "", " \t", "One", "one"]
    for _ in range(12):
        base = _words(dice, dice.randint(3, 120))
        for _ in range(dice.randint(1, 12)):
            copy = list(base)
            for _ in range(dice.randint(0, 6)):
                copy[dice.randrange(len(copy))] = dice.choice(_words(dice, 3))
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = [w.lower() for w in re.findall(r"[^ \t-\r]+", text or "")]
        n = min(words, len(own))
        sets.append({tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    frame = documents(spark, texts)
    got = near_dedup.near_duplicate_groups(frame, words).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), r, r == k) for k, (s, r) in enumerate(zip(sets, root))]
    kept = near_dedup.keep_one_of_each_group(_odd(frame), words)
    assert kept.columns == frame.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *(k for k, r in enumerate(root) if r == k)])


def test_repeated_passages_stay_once(spark):
    dice = random.Random(2)
    a, b, c, short = (" ".join(_words(dice, n)) for n in (30, 25, 60, 9))
    own = [" ".join(_words(dice, 20)) for _ in range(4)]
    texts = [f"{a}\n\n{b}\n{own[0]}\n{c}", f"{own[1]}\n{c}\n{a}\n{b}\n{short}", f"{a}\n{own[2]}\n{short}", f"{a}\n\n{b}\n{own[0]}\n{c}", None, "", f"{c}\n{c}"]
    frame = documents(spark, texts)
    found = line_dedup.delete_repeated_passages(frame)
    assert found.columns == [*frame.columns, "removed_"]
    rows = found.orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{own[1]}\n{short}", texts[2], "", None, "", ""]
    assert [(x.other_id, x.n_lines) for x in rows[1].removed_] == [(0, 1), (0, 2)]
    assert line_dedup.delete_repeated_passages(_odd(frame)).count() == len(texts) + 2


@pytest.mark.parametrize("least", [4, 50])
def test_passages_are_found_wherever_they_start_and_end(spark, least):
    dice, texts = random.Random(6), []
    for _ in range(60):
        words = _words(dice, dice.randint(0, 2 * least))
        for _ in range(dice.randint(0, 3) if texts else 0):
            other = dice.choice(texts).split()
            low = dice.randint(0, len(other))
            words += other[low:low + dice.randint(least // 2, 2 * least)] + _words(dice, dice.randint(0, 5))
        texts.append("".join(w + dice.choice([" "] * 9 + ["\n"]) for w in words).strip())
    texts += ["x " * 3 * least, "y " + "x " * 2 * least]
    seen, left = set(), []
    for text in texts:
        words = text.split()
        windows = [tuple(words[k:k + least]) for k in range(len(words) - least + 1)]
        gone = {k + i for k, window in enumerate(windows) if window in seen for i in range(least)}
        seen |= set(windows)
        left.append([w for k, w in enumerate(words) if k not in gone])
    rows = line_dedup.delete_repeated_passages(documents(spark, texts), least).orderBy("doc_id").collect()
    assert [r.text.split() for r in rows] == left
    for row in rows:
        for x in row.removed_:
            own, other = texts[row.doc_id], texts[x.other_id]
            assert own.split()[x.word:x.word + x.n_words] == other.split()[x.other_word:x.other_word + x.n_words]
            filled = [line.split() for line in other.split("\n") if line.strip()]
            assert sum(map(len, filled[:x.other_line])) <= x.other_word < sum(map(len, filled[:x.other_line + 1]))


def test_rows_of_one_id_lose_only_their_own_passages(spark):
    dice = random.Random(8)
    passage, longer, short = (" ".join(_words(dice, n)) for n in (60, 100, 5))
    rows = [(0, passage), (1, f"{short} {passage}"), (1, longer), (1, short)]
    found = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted([(0, passage), (1, short), (1, longer), (1, short)])


def test_rest_of_a_cut_line_keeps_its_spacing(spark):
    dice = random.Random(7)
    passage = _words(dice, 55)
    texts = [" ".join(passage), f"  one  two {' '.join(passage[:30])}\n{' '.join(passage[30:])} three\tfour \nfive"]
    rows = line_dedup.delete_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "  one  two\nthree\tfour \nfive"]
    assert [(x.line, x.n_lines, x.n_words) for x in rows[1].removed_] == [(0, 2, 55)]


def test_patience_alignment_follows_the_order_of_both():
    assert line_dedup.patience_blocks([(0, 10, 2), (1, 11, 2), (4, 3, 1), (6, 20, 3)]) == [(0, 10, 3), (6, 20, 3)]


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 300])
def test_test_items_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    dice = random.Random(3)
    items = [" ".join(_words(dice, n, 1)) for n in (3, 9, 10, 11, 40)] + [None, "..", " ".join(_words(dice, 14))]
    texts = [None, "", "?"] + [" ".join(_words(dice, 300, 1)) for _ in range(5)]
    texts += [f"Ja-{item.upper()}, {' '.join(_words(dice, 5))} {item[:30]}" for item in items if item]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-/:-`{-\x7f]+", (t or "").lower())
    rows = decontamination.find_test_items(documents(spark, texts), table.union(table)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        own, hits, names = split(text), set(), set()
        for name, item in enumerate(map(split, items)):
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hits |= set(range(k, k + n))
                    names.add(str(name))
        assert (row.n_words, set(row.hits), set(row.item_ids)) == (len(own), hits, names)
    swapped = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    near = decontamination.find_test_items(documents(spark, ["x two one y four three", "one two three"]), swapped).orderBy("doc_id").collect()
    assert [(r.item_ids, r.near_item_ids) for r in near] == [([], ["1"]), ([], [])]


def test_repetitive_items_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SLICE_POSTINGS", 50)
    dice = random.Random(5)
    items = [" ".join(dice.choices("ab", k=40)) for _ in range(20)] + ["a " * 30, "b", "a " * 30]
    texts = [" ".join(dice.choices("ab", k=200)) for _ in range(10)] + ["a " * 50]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for reach in (3, 10):
        for row in decontamination.find_test_items(documents(spark, texts), table, reach=reach).collect():
            own, hits, names = texts[row.doc_id].split(), set(), set()
            for name, item in enumerate(map(str.split, items)):
                n = min(10, len(item))
                windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
                for k in range(len(own) - n + 1):
                    if tuple(own[k:k + n]) in windows:
                        hits |= set(range(k, k + n))
                        names.add(str(name))
            assert (set(row.hits), set(row.item_ids)) == (hits, names)


def test_window_cut_by_the_start_of_the_first_document_is_no_match(spark):
    items = spark.createDataFrame([(1, "a a b c d e f g h i"), (2, "k l m n o p q r s t")], "item_id long, text string")
    texts = documents(spark, ["a b c d e f g h i", "k l m n o p q r s t", "a"]).coalesce(1)
    rows = decontamination.find_test_items(texts, items).orderBy("doc_id").collect()
    assert [(r.hits, r.item_ids) for r in rows] == [([], []), (list(range(10)), ["2"]), ([], [])]


def test_languages_of_held_out_texts(spark):
    dice = random.Random(4)
    # Made-up languages with their own letter frequencies.
    speak = {"x": "aaabbcde", "y": "eeeffgha", "z": "жзииклаа"}
    text = lambda lang: " ".join("".join(dice.choices(speak[lang], k=dice.randint(2, 7))) for _ in range(40))
    rows = [(text(lang), lang) for lang in speak for _ in range(20)]
    profiles = language_id.learn_profiles(spark.createDataFrame([*rows, (None, "x"), ("abc", None)], "text string, lang string"))
    held = [(text(lang), lang) for lang in speak for _ in range(10)] + [(None, "und"), ("", "und"), ("12 + 3!", "und")]
    found = language_id.predict_language(spark.createDataFrame(held, "text string, SCORE string"), profiles).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in held]
    assert all(0 <= r.score_ <= 1 for r in found)
    assert {r.lang_pred for r in language_id.predict_language(spark.createDataFrame(held, "text string, lang string"), {}).collect()} == {"und"}


def test_mix_meets_targets_and_repeats(spark):
    dice = random.Random(5)
    sources = [None, "a", "b", "b", "b", "b", "c"]
    texts = [" ".join(_words(dice, dice.randint(1, 60))) if k % 50 else None for k in range(6000)]
    frame = documents(spark, texts, sources)
    plan = mixing.plan_mix(frame)
    rows = sorted((r.doc_id, r.copies, r.size, str(r.source), r.source_size, r.target) for r in plan.collect())
    assert len(rows) == len(texts) and all(0 <= r[1] <= 3 for r in rows)
    total = sum(r[2] for r in rows)
    size = {r[3]: r[4] for r in rows}
    target, left = {}, dict(zip(["a", "b", "c", "None"], [1, 2, 3, 1]))
    while left:
        share = (total - sum(target.values())) / sum(left.values())
        full = [s for s, w in left.items() if w * share > 3 * size[s]]
        target |= {s: 3.0 * size[s] for s in full} if full else {s: w * share for s, w in left.items()}
        left = {s: w for s, w in left.items() if full and s not in full}
    for name, goal in target.items():
        own = [r for r in rows if r[3] == name]
        assert own[0][5] == pytest.approx(goal)
        assert sum(r[1] * r[2] for r in own) == pytest.approx(goal, abs=60)
    again = mixing.plan_mix(frame.repartition(3)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == [(r[0], r[1]) for r in rows]
    taken = mixing.take_mix(frame)
    assert taken.columns == [*frame.columns, "copies_"]
    assert {r.doc_id: r.copies_ for r in taken.collect()} == {r[0]: r[1] for r in rows if r[1]}


def test_private_data_on_held_out_texts():
    # All addresses and numbers here are made up.
    model, texts = private_data.default_model(), [private_data.compose_text(random.Random(k)) for k in range(10_000, 10_300)]
    tokens = [private_data.telling_tokens(t) for t, _ in texts]
    found = [set(private_data.entity_spans(t, own, labels)) for (t, _), own, labels in zip(texts, tokens, model.label(tokens), strict=True)]
    true = [set(spans) for _, spans in texts]
    hits = sum(len(a & b) for a, b in zip(found, true))
    assert hits >= 0.98 * sum(map(len, true)) and hits >= 0.98 * sum(map(len, found))


@pytest.mark.parametrize("text", [
    "a@b@c.de, x.y@z-1.example.net.", "@a.b a@b a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111 5", "4111111111111111",
    "+1 (578) 555-6437 4918187128635271", "+49 30 1234567) +1", "a" * 3000 + "@b.c", "é +1234567890 ü"])
def test_patterns_equal_plain_expressions(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else (2 * int(c) - 9 * (int(c) > 4)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    expected = [(kind, *m.span()) for kind, (rule, fits) in rules.items() for m in re.finditer(rule, text) if fits(m[0])]
    assert pattern_spans(text) == expected


def test_empty_tables_and_nulls(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    found = private_data.find_private_data(documents(spark, [None, "", "mail a@b.cd"])).orderBy("doc_id").collect()
    assert [len(r.spans) for r in found] == [0, 0, 1]
    for frame in (near_dedup.near_duplicate_groups(none), line_dedup.delete_repeated_passages(none), mixing.plan_mix(none),
                  decontamination.find_test_items(none, items), language_id.predict_language(none, {}), private_data.find_private_data(none)):
        assert frame.count() == 0
    assert decontamination.drop_contaminated(documents(spark, ["a b"]), items).count() == 1


def test_long_tokens_and_many_mentions_are_labelled_alike():
    # The address and the number are made up.
    model = private_data.default_model()
    long = "x" * 500 + "/?to=ann.lee@mail.example.org"
    number = "555 0100-7723"
    text = f"{long} call +44 {number} now " + " ".join(f"w{'abcdefghij'[k % 10]} (555)0100-7723 and" for k in range(100))
    tokens = private_data.telling_tokens(text)
    assert "address" in private_data._features(tokens)[0]
    labels = model.label([tokens])[0]
    assert labels[0] == private_data.LABELS.index("B-email")
    assert len({label for token, label in zip(tokens, labels, strict=True) if token.text == "(555)0100-7723"}) == 1


def test_index_is_stored_in_small_row_groups(spark, scratch):
    words = "array_join(transform(sequence(1, 250000), k -> string(k * 12 + id)), ' ')"
    decontamination.build_index(spark.range(0, 12, 1, 1).selectExpr("id AS doc_id", f"{words} AS text"), scratch)
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{scratch}/index/*.parquet")]
    assert sum(f.num_rows for f in files) > 2
    assert all(f.row_group(k).num_rows <= 2 for f in files for k in range(f.num_row_groups))

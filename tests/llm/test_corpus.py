"""Corpus operators on small made-up rows, against plain versions."""

import random

import pytest
from brute import one_edit, passage_digests, string_digests
from pyspark.sql import functions as F

from adfreq.llm import (
    byte_dedup, decontaminate, fingerprints, language, line_dedup, mixing, near_dedup, passage_dedup, repeats,
)
from adfreq.llm.chat_threads import link_replies

WORDS = "amber basin cedar delta ember fjord grove haven islet joker knoll ledge".split()


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, periodic, empty, null and long texts."""
    near = text(1).split()
    near[7] = "changed"
    return [
        (1, text(1)), (2, text(1)), (3, " ".join(near)), (4, text(4) + "\n" + text(1, 30)), (5, None), (6, ""),
        (7, "again " * 90), (8, "é" * 300), (9, text(9, 4000)), (10, text(9, 4000)[500:3000]), (11, "one"), (12, "one"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 0, 0, 0) for r in rows], "doc_id long, text string, source string, n_words int, id int, full int")


def test_repeated_passages_and_strings_match_plain_versions(docs, rows):
    cut = passage_dedup.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256))
    assert {r[0]: tuple(r)[1:] for r in cut.collect()} == passage_digests(rows)
    cut = byte_dedup.drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert {r[0]: tuple(r)[1:] for r in cut.collect()} == string_digests(rows)


def test_passage_in_other_surroundings_is_compared_by_whole_parts(spark, monkeypatch):
    passage = text(20, 50)
    rows = [(i, f"{text(30 + i)} {passage} {text(60 + i)}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    earliest, compared = repeats._earliest, {}

    def note(found, *keys):
        compared[keys] = found
        return earliest(found, *keys)

    monkeypatch.setattr(repeats, "_earliest", note)
    cut = byte_dedup.drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert {r[0]: tuple(r)[1:] for r in cut.collect()} == string_digests(rows)
    # Single windows are left to compare only next to the ends of the passage.
    assert compared["a", "b"].count() < 30 * len(rows)


def test_other_columns_stay(docs):
    assert {"id", "full", "source"} <= set(byte_dedup.drop_repeated_strings(docs).columns)
    assert {r.full for r in mixing.mix_sources(docs).collect()} == {0}


@pytest.mark.parametrize(
    "operator", [line_dedup.drop_repeated_lines, passage_dedup.drop_repeated_passages, byte_dedup.drop_repeated_strings]
)
def test_columns_named_like_helpers_keep_their_values(docs, rows, operator):
    named = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("_id", "_gone", "_cut", "_unique", " _id")})
    found = operator(named).select("doc_id", "_id", "_gone", "_cut", "_unique", " _id").collect()
    assert sorted(found) == sorted((i, f"_id{i}", f"_gone{i}", f"_cut{i}", f"_unique{i}", f" _id{i}") for i, _ in rows)


def test_mixing_keeps_columns_named_like_helpers(docs, rows):
    named = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in ("_of", "_full", "_final")})
    found = mixing.mix_sources(named).select("doc_id", "_of", "_full", "_final").collect()
    assert sorted(found) == sorted((i, f"_of{i}", f"_full{i}", f"_final{i}") for i, _ in rows)


def test_near_duplicates(docs):
    groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs, 3, 0.85).collect()}
    assert groups == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11}


def test_copies_that_resemble_only_the_original_are_one_group(spark):
    random.seed(5)
    original = [f"w{i}" for i in range(120)]
    made = [(1000, " ".join(original))]
    for i in range(30):  # made up for the test: three words changed in each
        copy = list(original)
        for place in random.sample(range(5, 115, 5), 3):
            copy[place] = f"changed{i}"
        made.append((i, " ".join(copy)))
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 3, 0.85)
    assert {r.component_id for r in groups.collect()} == {0}


def test_short_texts_with_a_word_added_are_linked(spark):
    made = []
    for i in range(40):
        words = [f"w{i}x{k}" for k in range(9)]
        made += [(2 * i, " ".join(words[:8])), (2 * i + 1, " ".join(words))]
    groups = near_dedup.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 5, 0.8)
    assert all(r.component_id == r.doc_id // 2 * 2 for r in groups.collect())


def test_lines_with_one_edit_go(spark):
    line = "a sentence that is long enough to count"
    made = [(1, line), (2, line[:9] + "X" + line[10:]), (3, "tiny\n" + line[:-3] + line[-2:]), (4, "q" + line + "q"), (5, None)]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: line, 2: "", 3: "tiny", 4: "q" + line + "q", 5: None}


def test_short_lines_go_only_if_equal(spark):
    made = [(1, "Menu\n\nHome"), (2, "Menu\n\nHomes\nHome\nmenu"), (3, "Menu")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {1: "Menu\n\nHome", 2: "\nHomes\nmenu", 3: ""}


@pytest.mark.parametrize("cell", [8, 1024])
def test_lines_go_exactly_if_an_earlier_one_is_within_one_edit(spark, monkeypatch, cell):
    monkeypatch.setattr(line_dedup, "CELL", cell)
    rng, made = random.Random(3), []
    bases = ["".join(rng.choice("ab é") for _ in range(n)) for n in (20, 21, 31, 32, 33, 64, 1500, 2047, 2048, 2100)]
    for i in range(150):
        line = rng.choice(bases)
        for _ in range(rng.randrange(3)):
            k = rng.choice([0, len(line) - 1, rng.randrange(len(line))])
            line = line[:k] + rng.choice(["", "x", line[k] + "y"]) + line[k + 1:]
        made.append((i // 3, line))
    texts = {i: "\n".join(line for j, line in made if j == i) for i in range(50)}
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {
        i: "\n".join(line for k, (j, line) in enumerate(made) if j == i and (
            not any(e == line or min(len(e), len(line)) >= 20 and one_edit(e, line) for _, e in made[:k])
        )) for i in range(50)
    }


def test_benchmark_items_with_edits_are_found(spark, docs):
    item = text(77, 30)
    edited = item[:50].upper() + item[52:100] + "," + item[100:]
    made = spark.createDataFrame([(1, text(5) + " " + edited + " end"), (2, text(6)), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, item), (9, None), (10, "short")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(made, benchmark).orderBy("doc_id").collect()] == [2, 3]
    assert decontaminate.drop_contaminated(made, benchmark.limit(0)).count() == 3


def test_benchmark_items_with_typographic_punctuation_are_found(spark):
    words = text(78, 30).split()
    plain = '"' + " ".join(words[:9]) + '" - ' + ", ".join(words[9:])
    curly = "\u201c" + "\u00a0".join(words[:9]) + "\u201d\u2014" + "\u2026 \u00ab".join(words[9:])
    made = spark.createDataFrame([(1, "é " + curly), (2, text(6)), (3, "\u201c")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(8, plain)], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(made, benchmark).orderBy("doc_id").collect()] == [2, 3]


def test_fingerprints_merge(spark):
    made = spark.createDataFrame([(text(1, 900), text(2, 200))], "a string, b string")
    a, b, both = (fingerprints.fingerprint(c) for c in (F.col("a"), F.col("b"), F.concat_ws(" ", "a", "b")))
    shares = made.select(fingerprints.containment(b, both), fingerprints.resemblance(fingerprints.merged(a, b), both)).first()
    assert min(shares) > 0.9


def test_mixture_uses_all_documents_and_keeps_the_limit(spark):
    made = [(i, "big" if i < 90 else None if i < 95 else "small", "w " * 10) for i in range(100)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, source string, text string"), max_repeats=2.5)
    uses = mixed.groupBy("doc_id", "source").count().collect()
    assert len(uses) == 100 and all(r["count"] == 1 for r in uses if r.source == "big")
    assert sum(r["count"] for r in uses if r.source == "small") == 12


def test_replies_follow_quotes(spark):
    # Made-up chat messages.
    made = [(1, 1, "user", "Hello there"), (2, 1, "assistant", "> hello  there\nHi"), (3, 1, "user", ">> Hello there\n> Hi\nBye"), (4, 1, "user", None)]
    found = link_replies(spark.createDataFrame(made, "message_id long, list_id long, role string, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth, r.content) for r in found) == [
        (1, 1, 0, "Hello there"), (2, 1, 1, "Hi"), (3, 1, 2, "Bye"), (4, 4, 0, ""),
    ]


def test_replies_take_the_last_of_many_equal_originals(spark):
    # Made-up chat messages: the same words again and again, over several spans of ids.
    made = [(i, 1, "user", "> ok\nsure" if i % 700 == 5 else "ok") for i in range(3, 3000) if i < 900 or i > 2100 or i % 700 == 5]
    found = link_replies(spark.createDataFrame(made, "message_id long, list_id long, role string, text string"))
    said = [i for i, *_, text in made if text == "ok"]
    assert {r.message_id: r.reply_to for r in found.where("reply_to IS NOT NULL").collect()} == {
        i: max(j for j in said if j < i) for i, *_, text in made if text != "ok"
    }


def linked(spark, made, **options):
    messages = spark.createDataFrame([(i, 1, "user", t) for i, t in made], "message_id long, list_id long, role string, text string")
    return {r.message_id: r.reply_to for r in link_replies(messages, **options).collect()}


def test_replies_to_parts_and_to_older_messages(spark):
    # Made-up chat messages.
    opening = "We meet on Monday. Bring the old maps.\nLunch is at noon.\n\nWho can drive us there?"
    made = [
        (1, opening), (2, "Other talk entirely, about boats."), (3, "> bring the OLD maps.\nI lost them."),
        (4, "> Lunch is at noon.\nToo late.\n> Who can drive us there?\nI can."),
        (5, ">> Bring the old maps.\n> Nobody on this list wrote that.\nPity."),
        (6, ">>> We meet on Monday.\n>> I lost them.\n> Gone since.\nReally?"), (7, "> Not so. I can.\nWhat?"), (8, "> I can.\nThanks."),
        (9, "I can."), (10, "> I can.\nGood."),
    ]
    assert linked(spark, made) == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 3, 7: None, 8: 4, 9: None, 10: 9}
    assert linked(spark, made, part_words=0)[7] == 4


def test_replies_match_a_plain_search(spark):
    # Made-up chat messages: few different sentences, so that many are said again.
    rng, made, said = random.Random(4), [], {}
    for i in range(0, 4000, 7):
        own = [f"Point {rng.randrange(90)} is fine." for _ in range(rng.randrange(1, 4))]
        quotes = {level: [f"Point {rng.randrange(120)} is fine." for _ in range(rng.randrange(3))] for level in (2, 1)}
        made.append((i, "\n".join([*(">" * n + " " + x for n, q in quotes.items() for x in q), *own])))
        said[i] = own, quotes

    def original(i):
        for level in (1, 2):
            quote = said[i][1][level]
            for piece in sorted({tuple(quote), *((x,) for x in quote)} - {()}, key=lambda p: -len(" ".join(p))):
                same = [j for j in said if j < i and tuple(said[j][0]) == piece]
                part = [j for j in said if j < i and len(piece) == 1 and piece[0] in said[j][0]]
                if same or part:
                    yield max(same or part), len(" ".join(piece)), level

    def best(i):
        found = list(original(i))
        found = [f for f in found if f[2] == min(x[2] for x in found)]
        return max((f for f in found if f[1] == max(x[1] for x in found)), default=(None,))[0]

    assert linked(spark, made) == {i: best(i) for i in said}


def test_language_rejects_texts_without_letters(spark):
    made = [(i, text(i), "aa") for i in range(40)] + [(i, text(i)[::-1], "bb") for i in range(40, 80)] + [(99, "123", None), (100, None, "aa")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    found = docs.select("doc_id", "lang", language.language_of(F.col("text"), model).alias("f")).select("*", "f.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 76
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {99, 100}

"""Operators on documents against plain restatements, over small made-up texts with odd rows."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, mixing, near_dedup, packing, personal_data, quality_model, quality_rules, sharding

PROSE = " ".join(f"w{i * 37 % 101}x{i}" for i in range(120))
# Made up for the tests, personal data included.
TEXTS = [
    PROSE, PROSE, PROSE.replace(" ", "\n"), PROSE.upper(), PROSE + " and one more", PROSE.replace("w0x0", "changed"),
    None, "", " \t\n\v\f\r", "one", "One", "two words", "a b c a b c a b c " * 20, "same line here\nsame line here\n\nother\n" * 3,
    "Ünï cödé — 漢字 😀 text with odd spaces " * 12, "x" * 70_000, "long " * 30_000, "# * $ % & | < >",
    "mail jo.doe+x@mail.example.org, a@b, ip 10.0.0.255 and 10.0.0.256, v1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111111111111112, call +1 (286) 555-5136 or +12", "😀 +49 30 1234567, a@b.co_x@y.com 0001.002.3.4",
]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, target int, score double, _digest int"


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with null sources, a repeated row, and columns named like results."""
    rows = [(i, t, None, (None, "a", "b", "é")[i % 4], len(t or ""), "s", 1, 0.5, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        sharding.assign_shards(empty, "doc_id", {0: 1.0}), mixing.mix_documents(empty), exact_dedup.mark_copies(empty), exact_dedup.drop_copies(empty),
        quality_rules.judge_documents(empty), quality_rules.drop_poor_documents(empty), near_dedup.group_documents(empty), near_dedup.drop_near_duplicates(empty),
        packing.pack_documents(empty), quality_model.score_documents(empty, labels), personal_data.find_personal_data(empty),
    ):
        assert found.count() == 0


def test_shards(documents):
    weights = {0: 1.0, 1: 1.0, 2: 2.0}
    rows = documents.sparkSession.range(6000).withColumnRenamed("id", "doc_id")
    placed = {r.doc_id: r for r in sharding.assign_shards(rows, "doc_id", weights).collect()}
    slots = defaultdict(list)
    for r in placed.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert abs(len(slots[2]) / 6000 - 0.5) < 0.03
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", weights | {3: 1.0}).collect()}
    assert all(grown[i] in (r.shard, 3) for i, r in placed.items())
    odd = sharding.assign_shards(documents, "doc_id", weights)
    assert odd.count() == len(TEXTS) + 1 and set(odd.columns) == {*documents.columns, "slot"}


def fair_targets(sizes, weights, share, most):
    """Share by weight again and again, each time taking out the sources that are full."""
    left, open_, out = share * sum(sizes.values()), dict(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] >= most * sizes[s]]
        if not full:
            return out | {s: level * weights[s] for s in open_}
        for s in full:
            out[s] = most * open_.pop(s)
            left -= out[s]
    return out


def test_mix_meets_targets_exactly(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 7 if i % 3 else 1}", i % 50) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "doc_id").collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fair_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for r in mixed:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_mixed_texts_hold_the_words_taken(documents):
    unique = documents.dropDuplicates(["doc_id"])
    counted = unique.withColumn("size", mixing.word_count(unique["text"]))
    taken = {r.doc_id: r.taken for r in mixing.mix_sources(counted, "doc_id").collect()}
    found = Counter()
    for r in mixing.mix_documents(unique).collect():
        found[r.doc_id] += len(words(r.text))
        assert (TEXTS[r.doc_id] or "").startswith(r.text or "")
    assert all(found[i] == n for i, n in taken.items())


def test_columns_of_the_caller_keep_their_values(spark):
    """Columns named like those that the stages work with, in documents that all of them keep."""
    names = ["size", "taken", "target", "source_size", "_digest", "_n", "n", "row", "_copy", "_text", "_order", "a.b"]
    rows = [(i, f"{PROSE} {i}", None, f"s{i % 2}", len(PROSE) + 2, *(f"{name}{i}" for name in names)) for i in range(6)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in names)
    table = spark.createDataFrame(rows, schema)
    for stage in (quality_rules.drop_poor_documents, exact_dedup.drop_copies, mixing.mix_documents):
        found = stage(table)
        assert found.columns == table.columns
        kept = {r[0]: tuple(r)[5:] for r in found.collect()}
        assert all(kept[i] == row[5:] for i, *_ in rows if i in kept for row in [rows[i]]) and len(kept) >= 5


def test_exact_copies(documents):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = defaultdict(list)
    for i in [*range(len(TEXTS)), 0]:
        groups[plain(TEXTS[i])].append(i)
    for r in exact_dedup.mark_copies(documents).collect():
        group = groups[plain(TEXTS[r.doc_id])]
        best = min(group, key=lambda i: (-len(TEXTS[i] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (best, len(group), best == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(plain(TEXTS[r.doc_id]).encode()).hexdigest()
    assert exact_dedup.drop_copies(documents).count() == len(groups)


def test_texts_that_share_a_digest_are_told_apart(documents):
    with pytest.raises(ValueError, match="shares a digest"):
        exact_dedup.mark_copies(documents, digest=lambda plain: F.substring(plain, 1, 1))


def test_copies_of_earlier_deliveries_are_found(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    mark = lambda rows, name, **options: {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(rows, store=f"{tmp_path}/seen", delivery=name, **options).collect()}
    first = table((5, "a b"), (6, "c"), (7, None))
    assert mark(first, "monday") == {5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True)}
    # A longer original takes over; a shorter or equal one with a larger id doesn't.
    later = table((8, "a  b"), (9, "c"), (10, "d"), (11, ""))
    found = {8: (8, 2, True), 9: (6, 2, False), 10: (10, 1, True), 11: (7, 2, False)}
    assert mark(later, "tuesday") == found
    assert mark(later, "tuesday") == found


def test_a_digest_shared_with_an_earlier_delivery_is_noticed(spark, tmp_path):
    first_letter = lambda plain: F.substring(plain, 1, 1)
    mark = lambda text: exact_dedup.mark_copies(spark.createDataFrame([(len(text), text)], "doc_id long, text string"), first_letter, str(tmp_path / "seen"))
    mark("abc")
    mark("b")
    with pytest.raises(ValueError, match="shares a digest"):
        mark("abcd")


def test_quality_counts(documents):
    for r in quality_rules.judge_documents(documents).collect():
        text = TEXTS[r.doc_id] or ""
        w = words(text)
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.kept and r.base_failed)


def test_a_bad_host_is_rejected_and_a_small_one_spared(spark):
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [(f"h{i}", i % 10 == 0) for i in range(50) for _ in range(40)] + [("small", True), (None, True)]
    found = {r.host: r.host_failed for r in quality_rules.judge_hosts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert found["bad"] and not found["h1"] and not found[None]


def shingles(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(documents):
    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in sets}
    for i, j in itertools.combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = {k: a if r == b else r for k, r in root.items()}
    for r in near_dedup.group_documents(documents).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)


def test_packed_ids_are_those_of_the_tokenizer(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents.dropDuplicates(["doc_id"])).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_end_markers_and_long_white_space_are_encoded_as_by_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test.
    texts = ["one <|endoftext|> two<|endoftext|>", "a" + " " * 1_100_000 + "b"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert b"".join(r.ids for r in pieces if r.doc_id == i) == b"".join(x.to_bytes(4, "little") for x in ids)


def test_windows_close_the_fullest_when_nothing_fits():
    closed = []
    windows = packing.Windows(10, 2, closed.append)
    for size in (6, 7, 3, 8):
        windows.place(size, size)
    assert closed == [[(0, 7), (7, 3)]]
    windows.place(5, 5)
    assert closed[1:] == [[(0, 8)]]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                yield m.start(), order, m.end()


def test_personal_data_holds_all_pattern_matches(documents):
    for r in personal_data.find_personal_data(documents.where("doc_id != 15")).collect():
        assert [(s.start, s.kind, s.end) for s in r.spans if s.base] == sorted(plain_spans(TEXTS[r.doc_id] or ""))
        assert r.spans == sorted(r.spans)


def test_a_card_number_does_not_hide_national_phone_numbers(spark):
    # Made up for the test.
    text = "Call 555-234-5678 today. Card 4111 1111 1111 1111."
    spans = personal_data.find_candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [text[s.start : s.end] for s in spans if s.base and s.rule == 1] == ["4111 1111 1111 1111"]
    assert [text[s.start : s.end] for s in spans if not s.base] == ["555-234-5678"]


def test_added_spans_on_planted_text(spark):
    """Precision and recall of what the labelers add to the fixed patterns. All values are made up for the test."""
    pick = random.Random(3)
    digits = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    area = lambda: f"{pick.randint(2, 9)}{pick.randint(0, 8)}{digits(1)}"
    local = lambda: f"{pick.randint(2, 9)}{digits(2)}"
    fixed = [
        lambda: f"+1 ({area()}) {local()}-{digits(4)}", lambda: f"+1 {area()}-{local()}-{digits(4)}", lambda: f"+49 30 {digits(7)}",
        lambda: f"user{digits(3)}@host{digits(1)}.org", lambda: f"jo.{digits(2)}@mail.example.com",
    ]
    wanted = [
        lambda: f"{area()}-{local()}-{digits(4)}", lambda: f"({area()}) {local()}-{digits(4)}", lambda: f"0{pick.randint(1, 9)} " + " ".join(digits(2) for _ in range(4)),
        lambda: f"030 {digits(7)}", lambda: f"ann{digits(2)} (at) host{digits(1)}.org", lambda: f"ann{digits(2)} at host dot com",
    ]
    decoys = [lambda: f"{digits(2)}-{digits(4)}-{digits(5)}", lambda: f"{digits(5)} {digits(3)} {digits(3)}", lambda: "000-000-0000", lambda: "111-111-1111"]
    cues, others = ["Call ", "Phone: ", "Contact ", "You may try ", "Ask for "], ["Order no. ", "Invoice ", "Part number ", "The code is "]
    rows, planted = [], set()
    for i in range(1500):
        kind = (fixed, fixed, wanted, decoys, decoys)[i % 5]
        before, value = pick.choice(others if kind is decoys else cues), pick.choice(kind)()
        rows.append((i, f"Made up. {before}{value} today."))
        if kind is wanted:
            planted.add((i, value))
    texts = dict(rows)
    found = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect() for s in r.spans if not s.base}
    precision, recall = len(found & planted) / max(len(found), 1), len(found & planted) / len(planted)
    assert precision >= 0.95 and recall >= 0.8, (precision, recall, sorted(found - planted)[:9], [texts[i] for i, _ in sorted(planted - found)[:9]])


def test_reliabilities_are_estimated_from_agreement():
    # The second and third labelers mostly agree with the rules; the fourth votes at random.
    votes = [((1, 1, 1, 1), 45), ((1, 1, 1, 0), 45), ((-1, -1, -1, 1), 45), ((-1, -1, -1, 0), 45), ((0, 1, 1, 0), 5), ((0, -1, -1, 0), 5)]
    share, rates = personal_data.estimate_reliabilities(votes)
    assert share[0, 1, 1, 0] > 0.9 and share[0, -1, -1, 0] < 0.1
    assert rates[1][1, 1] > 0.9 and abs(rates[3][1, 1] - rates[3][0, 1]) < 0.1


def test_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = quality_model.document_scores(spark, folder)
    known = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").select("doc_id", "predicted", "quality").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in known)
    assert sum(r.predicted == r.quality for r in known) > 0.97 * len(known) > 100

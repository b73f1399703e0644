"""Every column of the corpus queries over tables with odd rows, against plain restatements."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from math import log
from statistics import mean, variance

import pytest
import xxhash
from test_documents import fair_targets, plain_spans, shingles, words

from ledgerline.llm import chat, exact_dedup, mixing, near_dedup, packing, personal_data, quality_rules, sharding, url_filter


@pytest.fixture(scope="module")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").collect()


def by_values(rows):
    return Counter(tuple(r) for r in rows)


def test_shards(spark, odd, documents):
    def best_shard(doc_id, shards):
        seed = 42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        unit = lambda s: ((xxhash.xxh64_intdigest(struct.pack("<i", s), seed) >> 12) + 0.5) * 2.0**-52
        return max(range(shards), key=lambda s: (-1 / log(unit(s)), s))

    found, slots = sharding.document_shards(spark, odd).collect(), defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents]
    expected = ((i, len(t) + 1, zlib.crc32(t), "key", best_shard(i, 16), best_shard(i, 17)) for i, t in texts)
    assert by_values((r.doc_id, r["size"], r.text_crc32, r.law, r.shard, r.grown_shard) for r in found) == by_values(expected)


def test_url_verdicts(spark, odd):
    def judge(url):
        scheme, mark, rest = (url or "").partition("://")
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if mark else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        rules = [(len(at + start), at + start, verdict) for verdict, at, start in url_filter.RULES if f".{host}".endswith(f".{at}") and path.startswith(start)]
        return host, path, *(max(rules)[1:] if rules else (None, None))

    found = url_filter.page_verdicts(spark, odd).collect()
    assert {r.verdict for r in found} <= {"allow", "block"}
    expected = ((r.page_id, *judge(r.url)) for r in spark.read.parquet(f"{odd}/pages.parquet").collect())
    assert by_values((r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in found) == by_values(expected)


def test_source_mix(spark, odd, documents):
    sizes, taken = Counter(), Counter()
    for r in documents:
        sizes[r.source] += len(words(r.text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = fair_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    found = mixing.document_mix(spark, odd).collect()
    assert by_values((r.doc_id, r["size"]) for r in found) == by_values((r.doc_id, len(words(r.text))) for r in documents)
    total = {(sizes[s], round(targets[s], 3)) for s in sizes}
    for r in found:
        assert (r.source_size, round(r.target, 3)) in total and 0 <= r.taken <= 2 * r["size"]
        taken[r.source_size] += r.taken
    assert len(set(sizes.values())) == len(sizes) > 1
    assert all(abs(taken[sizes[s]] - targets[s]) <= 1 for s in sizes)


def test_exact_copies(spark, odd, documents):
    plain, groups = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or ""), defaultdict(list)
    for r in documents:
        groups[plain(r.text)].append(r)
    best = {t: min(g, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id for t, g in groups.items()}
    expected = ((r.doc_id, best[t], len(groups[t]), r.doc_id == best[t], hashlib.sha256(t.encode()).hexdigest()) for r in documents for t in [plain(r.text)])
    assert by_values(exact_dedup.document_copies(spark, odd).collect()) == by_values(expected)


def text_signs(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, window in enumerate(zip(w, w[1:], w[2:])) if seen[window] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_and_hosts(spark, odd, documents):
    failing, rows = defaultdict(list), []
    for r in documents:
        n, chars, symbols, dup_lines, repeated = signs = text_signs(r.text)
        base = n < 50 or 100 * repeated > 50 * n
        failing[r.source].append(base or symbols > 0.1 * chars or dup_lines > 0.03 * n or not 2 <= chars / max(n, 1) <= 14)
        rows.append((r.doc_id, r.source, signs, base))
    known = [f for host, f in failing.items() if host is not None]
    share = sum(map(sum, known)) / sum(map(len, known))
    beyond = variance(sum(f) / len(f) for f in known) - share * (1 - share) * mean(1 / len(f) for f in known)
    strength = max(share * (1 - share) / max(beyond, 1e-6) - 1, 2)
    rate = {host: (sum(f) + share * strength) / (len(f) + strength) for host, f in failing.items()}
    expected = ((i, *signs, base, not base and (host is None or rate[host] <= 0.6), round(rate[host], 9)) for i, host, signs, base in rows)
    assert by_values((*r[:-1], round(r.host_rate, 9)) for r in quality_rules.document_quality(spark, odd).collect()) == by_values(expected)


def test_packed_pieces(spark, odd, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, sequences = [], defaultdict(list)
    for r in documents:
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        parts = [(start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)]
        expected += [(r.doc_id, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), len(ids)) for start, part in parts]
    found = packing.document_pieces(spark, odd).collect()
    assert by_values((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in found) == by_values(expected)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_perspectives(spark, odd):
    plain = lambda text: text.replace("<|", "< |")
    dialogues = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/conversations.parquet").collect():
        dialogues[r.conv_id].add((r.turn is None, r.turn or 0, r.role or "unknown", r.text or ""))
    expected = []
    for conv_id, messages in dialogues.items():
        for speaker in {m[2] for m in messages} - {"system"}:
            text, spans = "", []
            for *_, role, said in sorted(messages):
                name = "system" if role == "system" else "assistant" if role == speaker else "user name=" + re.sub(r"\s+", " ", plain(role), flags=re.A)
                text += f"<|begin|>{name}\n"
                end = len(text) + len(plain(said)) + len("<|end|>")
                spans += [(len(text), end)] if role == speaker else []
                text += f"{plain(said)}<|end|>\n"
            expected.append((conv_id, speaker, text, tuple(spans)))
    found = chat.conversation_perspectives(spark, odd).collect()
    assert by_values((r.conv_id, r.speaker, r.text, tuple(map(tuple, r.spans))) for r in found) == by_values(expected)


def test_near_duplicates(spark, odd, documents):
    sets, holders = defaultdict(set), defaultdict(set)
    for r in documents:
        sets[r.doc_id] |= shingles(r.text)
    for i, found in sets.items():
        for s in found:
            holders[s].add(i)
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, both in Counter(j for s in own for j in holders[s]).items():
            if 100 * both >= 85 * (len(own) + len(sets[j]) - both):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    expected = ((r.doc_id, len(sets[r.doc_id]), top(r.doc_id), top(r.doc_id) == r.doc_id) for r in documents)
    found = near_dedup.document_groups(spark, odd).collect()
    assert by_values((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == by_values(expected)


def test_personal_data(spark, odd, documents):
    kinds = ("email", "ip", "card", "phone")

    def described(text):
        spans = sorted(plain_spans(text or ""))
        listed = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in spans]
        return *(sum(kind == k for _, kind, _ in spans) for k in range(4)), hashlib.sha256(",".join(listed).encode()).hexdigest()

    found = personal_data.document_personal_data(spark, odd).collect()
    assert by_values(r[:6] for r in found) == by_values((r.doc_id, *described(r.text)) for r in documents)
    for r in found:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert spans == sorted(spans, key=lambda s: (int(s[1]), kinds.index(s[0]))) and len(spans) >= r.n_email + r.n_ip + r.n_card + r.n_phone

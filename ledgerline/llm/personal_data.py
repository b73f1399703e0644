"""Personal data in texts: fixed patterns, and further spans by labelers that vote."""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, read_table

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Patterns for Java. Possessive repeats and the checks in front keep long runs of one class linear; they match the same spans as plain ones.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheaper test that a text must pass before a pattern is tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
IP_PARTS = r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|\z)){4}\z"

#: National phone numbers: in three groups, in pairs after a leading zero, and an area code with the rest in one piece.
NATIONAL = (r"\(?[0-9]{2,5}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,5}", r"0[1-9](?:[\x20.-][0-9]{2}){4}", r"\(?0[1-9][0-9]{1,3}\)?[\x20/-][0-9]{5,8}")
#: Looser shapes, for values that the fixed patterns miss: national phone numbers and spelt-out mail addresses.
LOOSE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}+){1,4}+|\x20at\x20[A-Za-z0-9-]{1,63}+(?:\x20dot\x20[A-Za-z0-9-]{1,63}+){1,4}+)",
    "phone": rf"(?<![\p{{L}}\p{{N}}+@/.#-])(?<![0-9)][\x20])(?:{'|'.join(NATIONAL)})(?![\p{{L}}\p{{N}}@/]|[\x20.,-][0-9])",
}
LOOSE_HINTS = {"email": r"[(\[]at[)\]]|\x20dot\x20", "phone": r"[0-9]\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3}|0[1-9](?:[\x20.-][0-9]{2}){4}|0[1-9][0-9]{1,3}\)?[\x20/-][0-9]{5}"}
#: Words before a value that name its kind, in English, German, French and Spanish.
CUES = r"(?i)\b(?:e-?mail|correo|courriel|contact|kontakt|phone|tel|call|mobile|telefon|tel[eé]fono|t[eé]l[eé]phone|fax|card|visa|karte|carte|tarjeta|ip|server|host)\b[^\p{L}]{0,6}\z"
#: Words before numbers that identify goods, papers or releases instead of people, in the same languages.
OTHER_CUES = r"(?i)\b(?:order|invoice|isbn|issn|part|item|serial|version|release|article|batch|bestellung|rechnung|artikel|commande|facture|pedido|factura|art[ií]culo)\b[^\p{L}]{0,3}(?:(?:no|nr|number|nummer|num[eé]ro|n[uú]mero)\b[^\p{L}]{0,3})?\z"
#: What is known of real values: ends of mail hosts (every two letters are a country's), leading digits and lengths of
#: the card networks, and dialling codes of countries, of North American areas and after a national leading zero.
KNOWN = {
    "email": r"(?i)[^A-Za-z0-9-](?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|aero|coop|museum|jobs|mobi|travel|app|dev|shop|site|online|cloud)\z",
    "card": r"\A(?:4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|5[1-5][0-9]{14}|2[2-7][0-9]{14}|3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11}|35[0-9]{14}|6(?:011|4[4-9][0-9]|5[0-9]{2})[0-9]{12}|62[0-9]{14,17}|(?:50|5[6-9]|6[0-9])[0-9]{10,17})\z",
    "phone": r"\A(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[0578][0-9]|9[679][0-9])|\(?0[1-9]|\(?[2-9][0-8][0-9]\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}\z)",
}
#: Addresses that belong to no one: this host, loopback, multicast, reserved, and those set aside for documentation.
NO_ONES_IP = r"\A(?:0|127|22[4-9]|2[3-5][0-9])\.|\A(?:192\.0\.2|198\.51\.100|203\.0\.113)\."
#: What a value of each kind usually looks like.
SHAPES = {
    "email": r"\A[A-Za-z][A-Za-z0-9._%+-]*\W.*[A-Za-z]{2,}\z",
    "ip": r"\A[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
    "card": r"\A(?:[0-9]{13,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\z",
    "phone": rf"\A(?:(?:\+[0-9]{{1,3}}[\x20.-])?(?:\([0-9]{{3}}\)|[0-9]{{3}})[\x20.-][0-9]{{3}}[\x20.-][0-9]{{4}}|{NATIONAL[1]}|{NATIONAL[2]})\z",
}
#: Numbers with fewer different digits are mostly placeholders.
DIFFERENT_DIGITS = 4
LABELERS = ("rule", "shape", "gazetteer", "context", "variety")
#: The rule labeler checks digits and sums, so its error rate is given; those of the others are estimated.
RULE_ERROR = 0.01
#: A further span is added from this probability on.
CONFIDENT = 0.9


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def find_all(text: Column, pattern: str, hint: str) -> Column:
    """All matches from left to right: ``start`` and ``end`` in code points, ``value``, and up to 24 characters ``before`` it.

    The pieces between matches give the positions. They are summed in blocks,
    so a text with very many matches takes no square time.
    """
    block = 256
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def positions(v: Column) -> Column:
        total = lambda items: F.aggregate(items, F.lit(0), lambda a, x: a + x)
        steps = F.zip_with(v["values"], F.slice(v["gaps"], 1, F.size(v["values"])), lambda x, gap: F.length(x) + F.length(gap))
        blocks = F.sequence(F.lit(0), F.floor(F.size(v["values"]) / block).cast("int"))
        sums = lambda s: F.struct(s.alias("steps"), F.transform(blocks, lambda b: total(F.slice(s, 1, b * block))).alias("sums"))

        def place(w: Column) -> Column:
            def one(value: Column, i: Column) -> Column:
                b = F.floor(i / block).cast("int")
                end = F.get(w["sums"], b) + total(F.slice(w["steps"], b * block + 1, i - b * block + 1))
                return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), F.substring(F.get(v["gaps"], i), -24, 24).alias("before"))

            return F.transform(v["values"], one)

        return let(let(steps, sums), place)

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return F.when(F.regexp_like(text, F.lit(hint)), let(found, positions)).otherwise(none)


def _votes(kind: str, base: bool):
    """Turns a match into a span with the labelers' votes: 1 for personal data, -1 against, 0 for none."""
    def judge(m: Column) -> Column:
        value, digits = m["value"], F.regexp_replace(m["value"], "[^0-9]", "")
        valid = {
            "email": F.lit(True),
            "ip": F.regexp_like(value, F.lit(IP_PARTS)),
            "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15),
        }[kind]
        listed = ~F.regexp_like(value, F.lit(NO_ONES_IP)) if kind == "ip" else F.regexp_like(digits if kind == "card" else value, F.lit(KNOWN[kind]))
        varied = F.size(F.array_distinct(F.split(digits, ""))) >= DIFFERENT_DIGITS
        vote = lambda holds, otherwise=-1: F.when(holds, 1).otherwise(otherwise)
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), F.lit(base).alias("base"),
            (vote(valid) if base else F.lit(0)).alias("rule"),
            vote(F.regexp_like(value, F.lit(SHAPES[kind]))).alias("shape"),
            vote(listed).alias("gazetteer"),
            vote(F.regexp_like(m["before"], F.lit(CUES)), F.when(F.regexp_like(m["before"], F.lit(OTHER_CUES)), -1).otherwise(0)).alias("context"),
            (vote(varied) if kind in ("card", "phone") else F.lit(0)).alias("variety"),
        )

    return judge


def find_candidates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: the matches of the fixed patterns, and looser ones that touch none of those that pass their checks."""
    text = F.coalesce(F.col("text"), F.lit(""))
    matched = lambda patterns, hints, base: F.concat(*[F.transform(find_all(text, patterns[k], hints[k]), _votes(k, base)) for k in patterns])
    both = F.struct(matched(PATTERNS, HINTS, True).alias("base"), matched(LOOSE, LOOSE_HINTS, False).alias("loose"))

    def apart(v: Column) -> Column:
        free = F.filter(v["loose"], lambda x: ~F.exists(v["base"], lambda b: (b["rule"] == 1) & (b["start"] < x["end"]) & (x["start"] < b["end"])))
        return F.concat(v["base"], free)

    return documents.select("doc_id", let(both, apart).alias("spans"))


def estimate_reliabilities(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[dict[tuple[int, ...], float], list[dict[tuple[int, int], float]]]:
    """Expectation-maximisation over ``(votes, count)`` pairs.

    Returns the probability of personal data for each combination of votes, and
    for each labeler the probability of a vote given the truth, as
    ``{(truth, vote): probability}``.  The first labeler's is fixed.
    """
    share = {v: 1 / (1 + exp(-2.0 * sum(v))) for v, _ in patterns}
    rates: list[dict[tuple[int, int], float]] = []
    for _ in range(rounds):
        yes = sum(share[v] * n for v, n in patterns)
        total = {1: yes + 1, 0: sum(n for _, n in patterns) - yes + 1}
        rates = [{(1, 1): 1 - RULE_ERROR, (1, -1): RULE_ERROR, (0, 1): RULE_ERROR, (0, -1): 1 - RULE_ERROR, (1, 0): 1.0, (0, 0): 1.0}]
        for j in range(1, len(patterns[0][0])):
            seen = {(truth, vote): 1 / 3 for truth in (0, 1) for vote in (-1, 0, 1)}
            for v, n in patterns:
                seen[1, v[j]] += share[v] * n
                seen[0, v[j]] += (1 - share[v]) * n
            rates.append({k: x / total[k[0]] for k, x in seen.items()})
        for v, _ in patterns:
            odds = log(total[1] / total[0]) + sum(log(r[1, x] / r[0, x]) for r, x in zip(rates, v, strict=True))
            share[v] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return share, rates


def train_span_model(candidates: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression on what the labelers other than the rules see.

    All candidates count; they are summed by their votes first, which leaves a
    few hundred rows at most whatever the corpus.  Each combination enters as
    personal data and as none, weighted by its probability.
    """
    counts = keep(candidates.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in LABELERS]).agg(F.count("*").alias("n")))
    patterns = [(tuple(r[c] for c in LABELERS), r["n"]) for r in counts.collect()]
    if not patterns:
        return {}
    share, _ = estimate_reliabilities(sorted(patterns))
    chance = F.lit(0.0)
    for votes, p in share.items():
        same = F.lit(True)
        for c, vote in zip(LABELERS, votes, strict=True):
            same &= F.col(c) == vote
        chance = F.when(same, p).otherwise(chance)
    weighted = counts.withColumn("p", chance).select("*", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
    weighted = weighted.withColumn("weight", F.col("n") * F.abs(F.lit(1.0) - F.col("label") - F.col("p"))).where("weight > 0")
    inputs = list(LABELERS[1:])
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(VectorAssembler(inputCols=inputs, outputCol="features").transform(weighted))
    return dict(zip(inputs, map(float, model.coefficients), strict=True)) | {"": float(model.intercept)}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``end``, ``base``) of every document, by start and kind.

    ``kind`` is the position in ``KINDS``.  Matches of the fixed patterns that
    pass their checks always stay (``base``).  Further candidates stay if the
    span model, trained on the labelers' votes over the whole corpus, is
    confident.  Null and empty texts have no spans.  Each row of ``documents``
    gives one row, repeated ones too.
    """
    candidates = keep(find_candidates(documents))
    model = train_span_model(candidates)

    def stays(s: Column) -> Column:
        odds = F.lit(model.get("", 0.0))
        for name in LABELERS[1:]:
            odds += s[name] * F.lit(model.get(name, 0.0))
        return F.when(s["base"], s["rule"] == 1).otherwise(odds >= log(CONFIDENT / (1 - CONFIDENT)))

    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["base"].alias("base"))
    return candidates.select("doc_id", F.array_sort(F.transform(F.filter("spans", stays), plain)).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == KINDS.index(kind)))).cast("long").alias(f"n_{kind}")
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

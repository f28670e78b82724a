"""Personal data in texts, found by patterns and by a classifier learned from weak labels.

Everything runs as Spark expressions.  Only counts of feature combinations, a table of fixed
size, come to the driver, where the classifier is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import exp, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("email", "ip", "card", "phone", "id")
#: Kinds whose valid matches are always reported; ``id`` numbers are reported if the classifier says so.
BASE_KINDS = KINDS[:4]

#: A match begins where a run of the leading characters begins, or right after the last match;
#: that and the possessive quantifiers keep the time linear on any text.
_RUN = r"(?:\G|(?<![{0}]))"
PATTERNS = {
    "email": _RUN.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "id": r"(?<![0-9A-Za-z+.(/-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{7,12})(?![0-9A-Za-z/-])",
}
#: A text without any of these has no match of the kind.
HINTS = {"email": "@", "ip": ".", "phone": "+"}

BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "nl", "uk", "us", "ca", "br", "in", "jp", "cn")
RESERVED_ADDRESSES = r"^0*(?:0|10|127|169\.0*254|192\.0*168|172\.0*(?:1[6-9]|2[0-9]|3[01])|2[2-5][0-9])\."
CARD_ISSUERS = r"^(?:3[0-9]|4|5[1-5]|2[2-7]|6)"
CALLING_CODES = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|21|22|23|24|25|26|29|35|37|38|42|50|59|67|68|69|85|88|96|97|99)"
PERSONAL_CUES = r"(?i)\b(?:phone|tel|telefon|t[eé]l[eé]fono?|t[eé]l[eé]phone|mobile|cell|fax|call|contact|mail|ssn|social security|passport|account|card|konto|compte|cuenta|ip)\b[^\n]{0,12}$"
TECHNICAL_CUES = r"(?i)(?:\b(?:version|release|build|section|isbn|issn|doi|page|figure|table|chapter|year|no|nr|port)\b[^\n]{0,6}|[§$€£v])$"
CONTEXT = 40

LABELERS = ("pattern", "gazetteer", "context")
FEATURES = (*LABELERS, "length", "left", "right")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _running_total(lengths: Column, block: int = 512) -> Column:
    """Cumulative sums of an array, in blocks so that long arrays aren't copied for every element."""

    def sums(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda a, v: F.concat(a, F.array(F.element_at(a, -1) + v)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, v: a + v)

    def blocks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
        return F.transform(firsts, lambda i: F.slice(values, i, F.lit(block)))

    def joined(parts: Column) -> Column:
        return _let(
            sums(F.transform(parts, total), F.lit(0)),
            lambda starts: F.flatten(F.transform(parts, lambda p, i: F.slice(sums(p, F.get(starts, i)), 2, block))),
        )

    return _let(lengths, lambda values: _let(blocks(values), joined))


def _matches(text: Column, kind: str) -> Column:
    """``array<struct<value, before, after, end>>``: leftmost matches that don't overlap, in code points."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))

    def located(gaps: Column) -> Column:
        parts = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")))
        return _let(
            parts,
            lambda ps: F.zip_with(
                ps,
                _running_total(F.transform(ps, lambda p: F.length(p["before"]) + F.length(p["value"]))),
                lambda p, end: F.struct(p["value"], F.right(F.substring_index(p["before"], "\n", -1), F.lit(CONTEXT)).alias("before"), p["after"], end.alias("end")),
            ),
        )

    hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
    none = F.array().cast("array<struct<value:string,before:string,after:string,end:int>>")
    return F.when(hint, _let(F.split(text, pattern, -1), located)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(kind == "email")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _votes(kind: str, m: Column) -> list[Column]:
    """The labelers' votes: 1 for personal data, -1 against it, 0 to abstain."""
    value, valid, never = m["value"], _valid(kind, m["value"]), F.lit(False)
    if kind == "id":
        pattern = _vote(value.rlike(r"[() .-]"), value.rlike(r"^(?:19|20)[0-9]{6}$|0000$"))
        gazetteer = _vote(never, value.rlike(r"^(?:000|666|9[0-9]{2})-[0-9]{2}-"))
    else:
        pattern = _vote(valid, ~valid)
        known = {
            "email": F.lower(F.substring_index(value, ".", -1)).isin(*TOP_LEVEL_DOMAINS),
            "ip": ~value.rlike(RESERVED_ADDRESSES),
            "card": _digits(value).rlike(CARD_ISSUERS),
            "phone": _digits(value).rlike(CALLING_CODES),
        }[kind]
        gazetteer = _vote(known, ~known)
    return [pattern, gazetteer, _vote(m["before"].rlike(PERSONAL_CUES), m["before"].rlike(TECHNICAL_CUES))]


def _border(char: Column) -> Column:
    """What a candidate borders on; ends of lines and of texts are the same, so a line can be searched on its own."""
    return F.when(char.isNull() | char.isin("", "\n"), "edge").when(char.rlike(r"\s"), "space").when(char.rlike(r"\w"), "word").otherwise("mark")


def candidates(text: Column) -> Column:
    """All possible spans of personal data, with the features that the classifier sees.

    ``array<struct<kind, start, end, base, features>>``; ``features`` holds ``name=value`` texts
    with few values each.
    """

    def candidate(kind: str) -> Callable[[Column], Column]:
        def of(m: Column) -> Column:
            features = [
                *_votes(kind, m),
                F.floor(F.log2(F.length(m["value"]))),
                _border(F.right(m["before"], F.lit(1))),
                _border(m["after"]),
            ]
            named = [F.concat(F.lit(f"{kind} {name}="), f.cast("string")) for name, f in zip(FEATURES, features)]
            return F.struct(
                F.lit(kind).alias("kind"),
                (m["end"] - F.length(m["value"])).alias("start"),
                m["end"].alias("end"),
                (_valid(kind, m["value"]) if kind in BASE_KINDS else F.lit(False)).alias("base"),
                F.array(*named).alias("features"),
            )

        return of

    whole = F.coalesce(text, F.lit(""))
    return F.concat(*(F.transform(_matches(whole, kind), candidate(kind)) for kind in KINDS))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal data: a bias plus a weight per feature."""

    bias: float
    weights: dict[str, float]

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        odds = F.aggregate(features, F.lit(self.bias), lambda a, f: a + F.coalesce(F.get(F.array(table[f]), F.lit(0)), F.lit(0.0)))
        return odds > 0


def _sigmoid(x: float) -> float:
    return 1 / (1 + exp(-max(-30.0, min(30.0, x))))


def estimate_reliabilities(patterns: list[tuple[str, tuple, float]], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern ``(kind, votes, count)`` marks personal data.

    Expectation-maximisation over a hidden class per candidate: it alternates between how often
    each labeler gives each vote for either class (one more of each vote is assumed), and the
    classes that follow from the votes.  It starts from the majority vote.
    """
    odds = [_sigmoid(2.0 * sum(votes)) for _, votes, _ in patterns]
    for _ in range(rounds):
        mass = {}
        for (kind, votes, n), p in zip(patterns, odds):
            for truth, part in ((1, p * n), (0, (1 - p) * n)):
                for key in ((kind, truth), *((i, v, truth) for i, v in enumerate(votes))):
                    mass[key] = mass.get(key, 0.0) + part
        total = {(i, t): sum(mass.get((i, v, t), 0.0) + 1 for v in (-1, 0, 1)) for i in range(len(LABELERS)) for t in (0, 1)}

        def likelihood(kind: str, votes: tuple, truth: int) -> float:
            prior = log1p(mass.get((kind, truth), 0.0))
            return prior + sum(log((mass.get((i, v, truth), 0.0) + 1) / total[i, truth]) for i, v in enumerate(votes))

        odds = [_sigmoid(likelihood(kind, votes, 1) - likelihood(kind, votes, 0)) for kind, votes, _ in patterns]
    return odds


def fit_classifier(rows: Iterable[tuple[list[str], int]], steps: int = 300, rate: float = 1.0) -> SpanClassifier:
    """Logistic regression from feature combinations and their counts to the estimated classes."""
    rows = [(tuple(features), n) for features, n in rows]
    if not rows:
        return SpanClassifier(0.0, {})
    votes = [tuple(int(f.split("=")[1]) for f in features[: len(LABELERS)]) for features, _ in rows]
    targets = estimate_reliabilities([(f[0].split(" ")[0], v, n) for (f, n), v in zip(rows, votes)])
    # Common combinations count more, but not so much that rare ones are never learned.
    sizes = [log1p(n) for _, n in rows]
    whole = sum(sizes)
    bias, weights = 0.0, {f: 0.0 for features, _ in rows for f in features}
    for _ in range(steps):
        slope, slopes = 0.0, dict.fromkeys(weights, 0.0)
        for (features, _), target, size in zip(rows, targets, sizes):
            error = (target - _sigmoid(bias + sum(weights[f] for f in features))) * size / whole
            slope += error
            for f in features:
                slopes[f] += error
        bias += rate * slope
        for f, s in slopes.items():
            weights[f] += rate * (s - 1e-4 * weights[f])
    return SpanClassifier(bias, weights)


def train(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learns from all candidates of all texts, counted by their features before anything is collected."""
    features = docs.select(F.explode(F.transform(candidates(F.col(text_col)), lambda c: c["features"])).alias("features"))
    return fit_classifier((r["features"], r["count"]) for r in features.groupBy("features").count().orderBy("features").collect())


def spans(text: Column, classifier: SpanClassifier) -> Column:
    """``array<struct<start, order, end, kind, base>>`` of the personal data in a text, by start and kind.

    Valid emails, addresses, card and phone numbers are always there.  Other candidates are
    there if the classifier accepts them and they touch no such span.
    """

    def chosen(found: Column) -> Column:
        def added(base: Column) -> Column:
            def free(c: Column) -> Column:
                return ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

            return F.concat(base, F.filter(found, lambda c: ~c["base"] & classifier.accepts(c["features"]) & free(c)))

        return _let(F.filter(found, lambda c: c["base"]), added)

    def ordered(c: Column) -> Column:
        order = F.array_position(F.lit(list(KINDS)), c["kind"])
        return F.struct(c["start"], order.alias("order"), c["end"], c["kind"], c["base"])

    return F.array_sort(F.transform(_let(candidates(text), chosen), ordered))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``doc_id, spans``.

    One row per input row, also for null and empty texts, which have no spans; repeated rows are
    searched each.  An empty table gives an empty result.  Other columns are not read.
    """
    classifier = train(docs, text_col)
    return docs.select(F.col(id_col).alias("doc_id"), spans(F.col(text_col), classifier).alias("spans"))


def summarize(found: DataFrame) -> DataFrame:
    """Counts of base spans per kind, a digest of them, and all spans as ``kind:start:end`` texts."""

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = [count(kind) for kind in BASE_KINDS]
    return found.withColumn("base", base).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces personal data in the texts by its kind, such as ``[EMAIL]``; all columns stay.

    Spans that overlap become one, named for the first.  Texts without personal data stay as
    they are, null ones included.  Lines are handled one by one, as no span crosses their ends.
    """
    classifier = train(docs, text_col)
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def merged(found: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            last = F.element_at(done, -1)
            grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["kind"].alias("kind"))
            new = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
            touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > s["start"])
            return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(F.concat(done, F.array(new)))

        return F.aggregate(found, none, add)

    def cleaned(line: Column) -> Column:
        def rebuilt(found: Column) -> Column:
            kept = F.transform(
                found,
                lambda s, i: F.concat(
                    F.substring(line, F.coalesce(F.get(found, i - 1)["end"], F.lit(0)) + 1, s["start"] - F.coalesce(F.get(found, i - 1)["end"], F.lit(0))),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"),
                ),
            )
            rest = F.substring(line, F.get(found, F.size(found) - 1)["end"] + 1, F.length(line))
            return F.when(F.size(found) == 0, line).otherwise(F.concat(F.array_join(kept, ""), rest))

        return F.when(line.rlike("[0-9@]"), _let(merged(spans(line, classifier)), rebuilt)).otherwise(line)

    text = F.col(text_col)
    return docs.withColumn(text_col, F.array_join(F.transform(F.split(text, "\n", -1), cleaned), "\n"))
